-- One row per round with its competitor, format, strokes, par and score against the whole card.
WITH r AS ({{round_rows}}),
s AS (SELECT *, starting_score + round_strokes - card_par AS round_score FROM r)
SELECT entry_id, scorecard_id, competitor_id, round_format, starting_score, round_strokes,
       card_par AS round_par, round_score,
       CASE WHEN round_score = 0 THEN 'E' WHEN round_score > 0 THEN '+' || round_score::VARCHAR
            WHEN round_score < 0 THEN round_score::VARCHAR END AS round_score_display,
       round_rating
FROM s
