-- Current version of each card (greatest updatedAt, then latest load) per roster user
-- who created it or appears on it, with 0 < version < 4.
WITH docs AS (
    SELECT raw_data, loaded_at,
           json_extract_string(raw_data, '$.objectId') AS scorecard_id,
           timezone('UTC', try_cast(json_extract_string(raw_data, '$.updatedAt') AS TIMESTAMPTZ)) AS updated_at,
           try_cast(json_extract_string(raw_data, '$.version') AS INTEGER) AS version
    FROM card_loads
    WHERE json_valid(raw_data) AND json_type(raw_data) = 'OBJECT'
), cur AS (
    SELECT * FROM docs
    WHERE scorecard_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY scorecard_id
                               ORDER BY updated_at DESC NULLS LAST, loaded_at DESC NULLS LAST, raw_data) = 1
), links AS (
    SELECT scorecard_id, updated_at, version, json_extract_string(raw_data, '$.createdBy.objectId') AS uid FROM cur
    UNION
    SELECT scorecard_id, updated_at, version, unnest(json_extract_string(raw_data, '$.users[*].objectId')) FROM cur
)
SELECT DISTINCT r.name AS user_name, l.scorecard_id, l.updated_at, l.version
FROM links l JOIN roster r ON r.user_object_id = l.uid
WHERE l.version > 0 AND l.version < 4
