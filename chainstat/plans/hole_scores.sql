-- One row per entry and hole score of every deduplicated card.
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
)
SELECT scorecard_id, entry_id, hole_number::INTEGER AS hole_number,
       try_cast(json_extract_string(hs, '$.strokes') AS INTEGER) AS strokes,
       try_cast(json_extract_string(hs, '$.changeVersion') AS INTEGER) AS change_version,
       CASE WHEN json_type(hs, '$.holeThrows') = 'ARRAY' THEN json_array_length(hs, '$.holeThrows')::INTEGER END AS throw_count
FROM h
