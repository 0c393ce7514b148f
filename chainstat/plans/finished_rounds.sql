-- Shared fragment: rounds on finished, non-deleted cards with their score.
SELECT *, starting_score + round_strokes - card_par AS round_score
FROM ({{round_rows}}) r WHERE is_finished AND NOT is_deleted
