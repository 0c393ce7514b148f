-- Played holes of every round with score, result name and play order (all columns but the version hash).
WITH p AS (SELECT * REPLACE (count(*) OVER (PARTITION BY entry_id) AS holes_played) FROM ({{played_hole_rows}}) x)
SELECT entry_id, hole_number::INTEGER AS hole_number, strokes, par, strokes - par AS hole_score,
       CASE WHEN strokes - par = 0 THEN 'E' WHEN strokes - par > 0 THEN '+' || (strokes - par)::VARCHAR
            WHEN strokes - par < 0 THEN (strokes - par)::VARCHAR END AS hole_score_display,
       CASE WHEN strokes = 1 THEN 'Ace'
            ELSE ['Condor', 'Albatross', 'Eagle', 'Birdie', 'Par', 'Bogey', 'Double Bogey', 'Triple Bogey',
                  'Quadruple Bogey+'][CASE WHEN strokes - par BETWEEN -4 AND 4 THEN strokes - par + 5 END] END AS hole_result,
       CASE WHEN holes_played > 0
            THEN ((hole_number - (starting_hole_index + 1) + holes_played) % holes_played + 1)::INTEGER END AS play_order
FROM p
