-- Shared fragment: participants of scored entries with their card's start date and creator.
WITH h AS ({{card_headers}}),
e AS (
    SELECT scorecard_id, start_date, created_by_user_id, unnest(json_extract(j, '$.entries[*]')) AS e FROM h
    WHERE json_type(j, '$.entries') = 'ARRAY'
),
scored AS (
    SELECT scorecard_id, start_date, created_by_user_id, json_extract_string(e, '$.objectId') AS entry_id,
           timezone('UTC', try_cast(json_extract_string(e, '$.updatedAt') AS TIMESTAMPTZ)) AS entry_updated_at, e
    FROM e WHERE json_type(e, '$.holeScores') = 'ARRAY'
),
guests AS (
    SELECT s.*, unnest(json_extract(e, '$.players[*]')) AS p FROM scored s WHERE json_type(e, '$.players') = 'ARRAY'
),
accounts AS (
    SELECT s.*, unnest(json_extract(e, '$.users[*]')) AS u FROM scored s WHERE json_type(e, '$.users') = 'ARRAY'
),
acc AS (
    SELECT scorecard_id, start_date, created_by_user_id, entry_id, entry_updated_at,
           json_extract_string(u, '$.objectId') AS player_id,
           coalesce(json_extract_string(u, '$.fullName'), json_extract_string(u, '$.name')) AS full_name,
           json_extract_string(u, '$.name') AS display_name, json_extract_string(u, '$.username') AS username
    FROM accounts
)
SELECT scorecard_id, start_date, created_by_user_id, entry_id, entry_updated_at,
       json_extract_string(p, '$.objectId') AS player_id, false AS is_account,
       NULL::VARCHAR AS full_name, NULL::VARCHAR AS first_name, NULL::VARCHAR AS last_name,
       json_extract_string(p, '$.name') AS display_name, NULL::VARCHAR AS username,
       try_cast(json_extract_string(p, '$.isDeleted') AS BOOLEAN) AS is_deleted
FROM guests WHERE json_extract_string(p, '$.objectId') IS NOT NULL
UNION ALL
SELECT scorecard_id, start_date, created_by_user_id, entry_id, entry_updated_at, player_id, true, full_name,
       split_part(full_name, ' ', 1), nullif(split_part(full_name, ' ', 2), ''), display_name, username, false
FROM acc WHERE player_id IS NOT NULL
