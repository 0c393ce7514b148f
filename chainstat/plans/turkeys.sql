-- Three birdies or better in a row, per layout and starting hole (1 to 16), with the layout's total.
WITH h AS ({{finished_holes}}),
t AS (
    SELECT a.layout_key AS group_key, a.hole_number AS start_hole
    FROM h a
    JOIN h b ON b.entry_id = a.entry_id AND b.hole_number = a.hole_number + 1
    JOIN h c ON c.entry_id = a.entry_id AND c.hole_number = a.hole_number + 2
    WHERE a.hole_score <= -1 AND b.hole_score <= -1 AND c.hole_score <= -1 AND a.hole_number BETWEEN 1 AND 16
),
g AS (SELECT group_key, start_hole, count(*) AS turkeys FROM t GROUP BY ALL)
SELECT group_key, start_hole::INTEGER AS start_hole, turkeys,
       (sum(turkeys) OVER (PARTITION BY group_key))::BIGINT AS total
FROM g
