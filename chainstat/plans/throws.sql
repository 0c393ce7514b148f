-- One row per recorded throw of every deduplicated card.
WITH d AS ({{deduped_cards}}),
e AS (
    SELECT scorecard_id, unnest(json_extract(j, '$.entries[*]')) AS e FROM d
    WHERE json_type(j, '$.entries') = 'ARRAY'
),
h AS (
    SELECT scorecard_id, json_extract_string(e, '$.objectId') AS entry_id,
           unnest(json_extract(e, '$.holeScores[*]')) AS hs,
           generate_subscripts(json_extract(e, '$.holeScores[*]'), 1) AS hole_number
    FROM e WHERE json_type(e, '$.holeScores') = 'ARRAY'
),
t AS (
    SELECT scorecard_id, entry_id, hole_number,
           unnest(json_extract(hs, '$.holeThrows[*]')) AS t,
           generate_subscripts(json_extract(hs, '$.holeThrows[*]'), 1) AS throw_number
    FROM h WHERE json_type(hs, '$.holeThrows') = 'ARRAY'
)
SELECT scorecard_id, entry_id, hole_number::INTEGER AS hole_number, throw_number::INTEGER AS throw_number,
       json_extract_string(t, '$.landingZone') AS landing_zone,
       try_cast(json_extract_string(t, '$.distance') AS DOUBLE) AS throw_distance
FROM t
