-- Best score, best rating and round count per layout, competitor and format; the 100 with most rounds.
WITH f AS ({{finished_rounds}}),
g AS (
    SELECT layout_key, competitor_id, round_format, min(round_score) AS best_score, max(round_rating) AS best_rating,
           count(*) AS rounds
    FROM f GROUP BY layout_key, competitor_id, round_format
)
SELECT g.*, a.state, a.is_retired
FROM g LEFT JOIN layout_attributes a ON a.layout_id = g.layout_key
ORDER BY rounds DESC, layout_key, competitor_id, round_format
LIMIT 100
