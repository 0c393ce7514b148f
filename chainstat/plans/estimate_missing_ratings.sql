-- Ratings of unrated singles rounds: the layout's mean, corrected by the round's score for each hole played.
WITH h AS (SELECT entry_id, avg(coalesce(strokes - par, 0)) AS a_hole FROM ({{played_hole_rows}}) x GROUP BY entry_id),
f AS (SELECT r.*, h.a_hole FROM ({{finished_rounds}}) r LEFT JOIN h USING (entry_id) WHERE round_format = 'Singles'),
g AS (SELECT avg(round_rating) AS rating, avg(a_hole) AS a_hole FROM f WHERE round_rating IS NOT NULL),
l AS (SELECT layout_key, (sum(round_rating) + 5 * any_value(g.rating)) / (count(*) + 5) AS level,
             (coalesce(sum(f.a_hole), 0) + 5 * any_value(g.a_hole)) / (count(f.a_hole) + 5) AS usual
      FROM f, g WHERE round_rating IS NOT NULL GROUP BY layout_key),
s AS (SELECT regr_slope(round_rating - level, a_hole - usual) AS slope FROM f JOIN l USING (layout_key) WHERE round_rating IS NOT NULL)
SELECT entry_id, layout_key, round_score,
       coalesce(level, g.rating) + coalesce(slope * (f.a_hole - coalesce(usual, g.a_hole)), 0) AS predicted
FROM f CROSS JOIN g CROSS JOIN s LEFT JOIN l USING (layout_key) WHERE round_rating IS NULL
