-- Shared fragment: played holes of finished rounds with score and competitor.
WITH p AS ({{played_hole_rows}}),
f AS (SELECT entry_id, competitor_id, layout_key, course_key, start_date, round_score FROM ({{finished_rounds}}) x)
SELECT f.*, p.hole_number::INTEGER AS hole_number, p.strokes, p.par, p.strokes - p.par AS hole_score
FROM p JOIN f USING (entry_id)
