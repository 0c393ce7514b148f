-- Typed header fields of every raw row that is a JSON object with a non-null objectId.
WITH t AS (
    SELECT raw_data AS j, user_name, loaded_at FROM card_loads
    WHERE json_valid(raw_data) AND json_type(raw_data) = 'OBJECT'
      AND json_extract_string(raw_data, '$.objectId') IS NOT NULL
)
SELECT json_extract_string(j, '$.objectId') AS scorecard_id,
       json_extract_string(j, '$.courseId') AS course_id,
       trim(json_extract_string(j, '$.courseName')) AS course_name,
       json_extract_string(j, '$.layoutId') AS layout_id,
       trim(json_extract_string(j, '$.layoutName')) AS layout_name,
       json_extract_string(j, '$.courseName') || ' - ' || json_extract_string(j, '$.layoutName') AS layout_full_name,
       timezone('UTC', try_cast(json_extract_string(j, '$.startDate.iso') AS TIMESTAMPTZ)) AS start_date,
       timezone('UTC', try_cast(json_extract_string(j, '$.endDate.iso') AS TIMESTAMPTZ)) AS end_date,
       json_extract_string(j, '$.playFormat') AS play_format,
       try_cast(json_extract_string(j, '$.startingHoleIndex') AS INTEGER) AS starting_hole_index,
       try_cast(json_extract_string(j, '$.stepCount') AS INTEGER) AS step_count,
       try_cast(json_extract_string(j, '$.floorsAscended') AS INTEGER) AS floors_ascended,
       try_cast(json_extract_string(j, '$.floorsDescended') AS INTEGER) AS floors_descended,
       try_cast(json_extract_string(j, '$.distance') AS DOUBLE) AS total_distance,
       json_extract_string(j, '$.difficulty') AS difficulty,
       json_extract_string(j, '$.customName') AS custom_name,
       json_extract_string(j, '$.notes') AS notes,
       try_cast(json_extract_string(j, '$.version') AS INTEGER) AS version,
       try_cast(json_extract_string(j, '$.isFinished') AS BOOLEAN) AS is_finished,
       coalesce(try_cast(json_extract_string(j, '$.isPublic') AS BOOLEAN), true) AS is_public,
       coalesce(try_cast(json_extract_string(j, '$.isDeleted') AS BOOLEAN), false) AS is_deleted,
       json_extract_string(j, '$.createdBy.objectId') AS created_by_user_id,
       CASE WHEN json_type(j, '$.holes') = 'ARRAY' THEN json_array_length(j, '$.holes')::INTEGER END AS hole_count,
       timezone('UTC', try_cast(json_extract_string(j, '$.createdAt') AS TIMESTAMPTZ)) AS created_at,
       timezone('UTC', try_cast(json_extract_string(j, '$.updatedAt') AS TIMESTAMPTZ)) AS updated_at,
       user_name, loaded_at
FROM t
