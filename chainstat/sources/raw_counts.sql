-- Raw row counts by user, by UTC creation date of the document, and by (file, load time).
WITH docs AS (
    SELECT *,
           CASE WHEN json_valid(raw_data) AND json_type(raw_data) = 'OBJECT'
                THEN json_extract_string(raw_data, '$.createdAt') END AS created_text
    FROM card_loads
)
SELECT 'user' AS grouping, user_name AS group_value, count(*)::BIGINT AS rows FROM docs GROUP BY 2
UNION ALL
SELECT 'created_date',
       strftime(timezone('UTC', try_cast(created_text AS TIMESTAMPTZ)), '%Y-%m-%d'),
       count(*)::BIGINT
FROM docs GROUP BY 2
UNION ALL
SELECT 'file', file_name || '|' || strftime(loaded_at, '%Y-%m-%d %H:%M:%S.%f'), count(*)::BIGINT
FROM docs GROUP BY 2
