-- One row per entry of every deduplicated card.
WITH d AS ({{deduped_cards}}),
e AS (
    SELECT scorecard_id, unnest(json_extract(j, '$.entries[*]')) AS e FROM d
    WHERE json_type(j, '$.entries') = 'ARRAY'
)
SELECT scorecard_id,
       json_extract_string(e, '$.objectId') AS entry_id,
       timezone('UTC', try_cast(json_extract_string(e, '$.createdAt') AS TIMESTAMPTZ)) AS created_at,
       timezone('UTC', try_cast(json_extract_string(e, '$.updatedAt') AS TIMESTAMPTZ)) AS updated_at,
       try_cast(json_extract_string(e, '$.includeInHandicaps') AS BOOLEAN) AS include_in_handicaps,
       try_cast(json_extract_string(e, '$.includeInProfile') AS BOOLEAN) AS include_in_profile,
       try_cast(json_extract_string(e, '$.startingScore') AS INTEGER) AS starting_score,
       try_cast(json_extract_string(e, '$.roundRating') AS DOUBLE) AS round_rating,
       (coalesce(CASE WHEN json_type(e, '$.players') = 'ARRAY' THEN json_array_length(e, '$.players') END, 0)
        + coalesce(CASE WHEN json_type(e, '$.users') = 'ARRAY' THEN json_array_length(e, '$.users') END, 0))::INTEGER AS player_count,
       CASE WHEN json_type(e, '$.holeScores') = 'ARRAY' THEN json_array_length(e, '$.holeScores')::INTEGER END AS hole_count
FROM e
