-- Shared fragment: one row per scorecard id with the winning copy group's document text (j),
-- the merged copy fields and the group's first load time.
SELECT scorecard_id, j, step_count, floors_ascended, floors_descended, total_distance, notes, loaded_at
FROM (
    SELECT scorecard_id, any_value(j) AS j,
           max(try_cast(json_extract_string(j, '$.stepCount') AS INTEGER)) AS step_count,
           max(try_cast(json_extract_string(j, '$.floorsAscended') AS INTEGER)) AS floors_ascended,
           max(try_cast(json_extract_string(j, '$.floorsDescended') AS INTEGER)) AS floors_descended,
           max(try_cast(json_extract_string(j, '$.distance') AS DOUBLE)) AS total_distance,
           max(json_extract_string(j, '$.notes')) AS notes,
           min(loaded_at) AS loaded_at,
           max(timezone('UTC', try_cast(json_extract_string(j, '$.updatedAt') AS TIMESTAMPTZ))) AS upd,
           max(try_cast(json_extract_string(j, '$.version') AS INTEGER)) AS ver
    FROM (
        SELECT json_extract_string(raw_data, '$.objectId') AS scorecard_id, raw_data AS j, loaded_at,
               json_merge_patch(raw_data, '{"stepCount": null, "floorsAscended": null, "floorsDescended": null, "distance": null, "notes": null}') AS copy_group
        FROM card_loads
        WHERE json_valid(raw_data) AND json_type(raw_data) = 'OBJECT'
          AND json_extract_string(raw_data, '$.objectId') IS NOT NULL
    ) g
    GROUP BY scorecard_id, copy_group
) groups
QUALIFY row_number() OVER (PARTITION BY scorecard_id ORDER BY loaded_at, upd DESC NULLS LAST, ver DESC NULLS LAST) = 1
