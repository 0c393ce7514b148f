-- Shared fragment: entries with scores and participants on cards with a layout, with the competitor,
-- strokes, the card's par and the hole and score lists.
WITH c AS ({{layout_cards}}),
cp AS (
    SELECT *, list_sum(list_transform(CASE WHEN json_type(j, '$.holes') = 'ARRAY' THEN json_extract_string(j, '$.holes[*].par') END,
                                      lambda x: try_cast(x AS BIGINT))) AS card_par,
           CASE WHEN json_type(j, '$.holes') = 'ARRAY' THEN json_extract(j, '$.holes[*]') END AS holes
    FROM c
),
e AS (
    SELECT cp.*, unnest(json_extract(j, '$.entries[*]')) AS e FROM cp WHERE json_type(j, '$.entries') = 'ARRAY'
),
r AS (
    SELECT e.*, json_extract_string(e, '$.objectId') AS entry_id,
           list_sort(list_distinct(list_concat(
               coalesce(CASE WHEN json_type(e, '$.players') = 'ARRAY' THEN json_extract_string(e, '$.players[*].objectId') END, []::VARCHAR[]),
               coalesce(CASE WHEN json_type(e, '$.users') = 'ARRAY' THEN json_extract_string(e, '$.users[*].objectId') END, []::VARCHAR[])))) AS members,
           CASE WHEN json_type(e, '$.holeScores') = 'ARRAY' THEN json_extract(e, '$.holeScores[*]') END AS scores,
           try_cast(json_extract_string(e, '$.startingScore') AS INTEGER) AS starting_score,
           try_cast(json_extract_string(e, '$.roundRating') AS DOUBLE) AS round_rating,
           timezone('UTC', try_cast(json_extract_string(e, '$.createdAt') AS TIMESTAMPTZ)) AS entry_created_at,
           timezone('UTC', try_cast(json_extract_string(e, '$.updatedAt') AS TIMESTAMPTZ)) AS entry_updated_at
    FROM e
)
SELECT scorecard_id, entry_id, course_key, layout_key, start_date, is_finished, is_deleted, starting_hole_index,
       card_par, holes, scores, members, starting_score, round_rating, entry_created_at, entry_updated_at,
       CASE WHEN len(members) = 1 THEN members[1] ELSE array_to_string(members, '_') END AS competitor_id,
       CASE len(members) WHEN 1 THEN 'Singles' WHEN 2 THEN 'Doubles' WHEN 3 THEN 'Triples' ELSE 'Team' END AS round_format,
       list_sum(list_transform(scores, lambda s: try_cast(json_extract_string(s, '$.strokes') AS BIGINT))) AS round_strokes,
       len(list_filter(scores, lambda s: try_cast(json_extract_string(s, '$.strokes') AS INTEGER) > 0)) AS holes_played
FROM r WHERE len(scores) > 0 AND len(list_filter(members, lambda m: m IS NOT NULL)) > 0
