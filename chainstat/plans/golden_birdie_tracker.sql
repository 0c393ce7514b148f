-- Birdies per competitor, layout and hole, against a golden-birdie threshold of 10.
WITH h AS ({{finished_holes}})
SELECT competitor_id, layout_key, hole_number, count(*) AS plays, count_if(hole_score = -1) AS birdies,
       CASE WHEN count_if(hole_score = -1) >= 10 THEN 'Golden Birdie'
            WHEN count_if(hole_score = -1) = 9 THEN 'One Birdie Away'
            ELSE 'More Than One Birdie Away' END AS status
FROM h GROUP BY competitor_id, layout_key, hole_number
