-- Per competitor and type of throw: throws and strokes gained on the field, over holes whose throws are recorded in full.
WITH h AS ({{finished_holes}}),
t AS (
    SELECT h.competitor_id, h.layout_key, h.hole_number, h.entry_id, h.strokes, x.throw_number, x.throw_type, x.throw_to,
           CASE WHEN x.throw_number = 1 THEN concat('tee ', h.layout_key, '#', h.hole_number) ELSE x.throw_from END AS lie
    FROM h JOIN ({{fct_throw}}) x USING (entry_id, hole_number)
),
complete AS (
    SELECT entry_id, hole_number FROM t GROUP BY ALL
    HAVING count(*) = any_value(strokes) AND count(throw_to) = count(*) AND count_if(throw_to = 'Basket') = 1
       AND arg_max(throw_to, throw_number) = 'Basket'
),
c AS (SELECT t.*, strokes - throw_number + 1 AS strokes_left FROM t JOIN complete USING (entry_id, hole_number)),
e AS (SELECT lie, avg(strokes_left) AS expected FROM c GROUP BY lie),
g AS (
    SELECT competitor_id, throw_type,
           expected - 1 - coalesce(lead(expected) OVER (PARTITION BY entry_id, hole_number ORDER BY throw_number), 0) AS gain
    FROM c JOIN e USING (lie)
)
SELECT competitor_id, throw_type, count(*) AS throws, sum(gain) AS strokes_gained FROM g GROUP BY ALL
