-- The 500 newest finished rounds within 24 months of the newest finished round, ranked.
WITH r AS ({{round_rows}}),
fin AS (SELECT * FROM r WHERE is_finished AND NOT is_deleted),
as_of AS (SELECT max(start_date)::DATE AS d FROM fin)
SELECT (row_number() OVER (ORDER BY start_date DESC NULLS LAST, round_rating DESC NULLS LAST, entry_id))::INTEGER AS rank,
       entry_id, start_date, competitor_id, course_key, layout_key, round_format, round_strokes,
       starting_score + round_strokes - card_par AS round_score, round_rating
FROM fin, as_of
WHERE start_date >= (as_of.d - INTERVAL 24 MONTH)
ORDER BY rank LIMIT 500
