-- Per layout and hole: golden birdies (10th birdie) earned, birdie rate, and plays needed to earn one.
WITH h AS ({{finished_holes}}),
seq AS (
    SELECT *, row_number() OVER w AS play_no,
           sum(CASE WHEN hole_score = -1 THEN 1 ELSE 0 END) OVER (w ROWS UNBOUNDED PRECEDING) AS running
    FROM h
    WINDOW w AS (PARTITION BY competitor_id, layout_key, hole_number ORDER BY start_date ASC NULLS FIRST, entry_id)
),
earned AS (
    SELECT layout_key, hole_number, competitor_id, min(play_no) AS needed FROM seq WHERE running >= 10 GROUP BY ALL
),
g AS (
    SELECT layout_key, hole_number, count(*) AS plays, count_if(hole_score = -1) * 100.0 / count(*) AS birdie_rate
    FROM h GROUP BY ALL
)
SELECT g.layout_key, g.hole_number, g.plays, g.birdie_rate, count(e.competitor_id) AS golden,
       avg(e.needed) AS mean_rounds_needed, min(e.needed)::BIGINT AS fewest_rounds_needed
FROM g LEFT JOIN earned e USING (layout_key, hole_number)
GROUP BY g.layout_key, g.hole_number, g.plays, g.birdie_rate
