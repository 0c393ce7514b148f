-- Played holes on non-deleted cards with context, score and throwing statistics (all columns but the hole hash).
WITH r AS (SELECT * FROM ({{round_rows}}) x WHERE NOT is_deleted),
p AS ({{played_hole_rows}}),
ts AS ({{throwing_stats}}),
dc AS ({{dim_course}}),
dl AS ({{dim_layout}}),
dp AS ({{dim_player}}),
dt AS ({{dim_team}}),
names AS (
    SELECT player_id AS competitor_id, coalesce(first_name, display_name) AS competitor_name FROM dp
    UNION ALL SELECT team_id, team_name FROM dt
)
SELECT r.scorecard_id, r.start_date AS scorecard_date, r.entry_id AS round_sk, r.course_key AS course_sk,
       dc.course_name, r.layout_key AS layout_sk, dl.layout_full_name AS course_layout_name,
       r.competitor_id AS competitor_sk, n.competitor_name, p.hole_number::INTEGER AS hole_number, p.par AS hole_par,
       p.strokes AS hole_strokes, p.strokes - p.par AS hole_score,
       CASE WHEN p.strokes - p.par = 0 THEN 'E' WHEN p.strokes - p.par > 0 THEN '+' || (p.strokes - p.par)::VARCHAR
            WHEN p.strokes - p.par < 0 THEN (p.strokes - p.par)::VARCHAR END AS hole_score_display,
       CASE WHEN p.strokes = 1 THEN 'Ace'
            ELSE ['Condor', 'Albatross', 'Eagle', 'Birdie', 'Par', 'Bogey', 'Double Bogey', 'Triple Bogey',
                  'Quadruple Bogey+'][CASE WHEN p.strokes - p.par BETWEEN -4 AND 4 THEN p.strokes - p.par + 5 END] END AS hole_result,
       round(round(try_cast(json_extract_string(p.hole, '$.distance') AS DOUBLE)) * 3.28084) AS hole_distance,
       ts.has_throwing_stats, ts.fairway_hits, ts.fairway_attempts, ts.gir_c2, ts.gir_c1, ts.parked,
       ts.c1_putts_made, ts.c1_putts_attempted, ts.c1x_putts_made, ts.c1x_putts_attempted, ts.c2_putts_made,
       ts.c2_putts_attempted, ts.distance_made_from, ts.zone_made_from
FROM r JOIN p USING (entry_id)
LEFT JOIN ts ON ts.entry_id = p.entry_id AND ts.hole_number = p.hole_number
LEFT JOIN dc ON dc.course_key = r.course_key
LEFT JOIN dl ON dl.layout_key = r.layout_key
LEFT JOIN names n ON n.competitor_id = r.competitor_id
