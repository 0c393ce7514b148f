-- Shared fragment: played holes (strokes > 0) of every round that fall on a hole of the card.
WITH r AS ({{round_rows}}),
h AS (
    SELECT r.*, unnest(scores) AS hs, generate_subscripts(scores, 1) AS hole_number FROM r
),
p AS (
    SELECT entry_id, scorecard_id, hole_number, holes_played, starting_hole_index, hs,
           try_cast(json_extract_string(hs, '$.strokes') AS INTEGER) AS strokes,
           holes[hole_number] AS hole
    FROM h
)
SELECT *, try_cast(json_extract_string(hole, '$.par') AS INTEGER) AS par FROM p
WHERE strokes > 0 AND hole IS NOT NULL AND json_type(hole) = 'OBJECT'
