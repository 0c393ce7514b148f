-- JSON path projection of every raw document that is an object with a non-null objectId.
WITH t AS (
    SELECT user_name, loaded_at, raw_data FROM card_loads
    WHERE json_valid(raw_data) AND json_type(raw_data) = 'OBJECT'
)
SELECT user_name, loaded_at,
       json_extract_string(raw_data, '$.objectId') AS scorecard_id,
       json_extract_string(raw_data, '$.courseName') AS course_name,
       try_cast(json_extract_string(raw_data, '$.entries[0].roundRating') AS DOUBLE) AS first_rating,
       try_cast(json_extract_string(raw_data, '$.holes[0].par') AS INTEGER) AS first_par,
       CASE WHEN json_type(raw_data, '$.holes') = 'ARRAY' THEN json_array_length(raw_data, '$.holes') END AS hole_count
FROM t
WHERE json_extract_string(raw_data, '$.objectId') IS NOT NULL
