-- Holes under par right after a hole over par in the same round, per layout and hole (2 to 18).
WITH h AS ({{finished_holes}}),
t AS (
    SELECT b.layout_key AS group_key, b.hole_number
    FROM h a JOIN h b ON b.entry_id = a.entry_id AND b.hole_number = a.hole_number + 1
    WHERE a.hole_score > 0 AND b.hole_score < 0 AND b.hole_number BETWEEN 2 AND 18
),
g AS (SELECT group_key, hole_number, count(*) AS bounce_backs FROM t GROUP BY ALL)
SELECT group_key, hole_number::INTEGER AS hole_number, bounce_backs,
       (sum(bounce_backs) OVER (PARTITION BY group_key))::BIGINT AS total
FROM g
