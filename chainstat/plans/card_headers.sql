-- Shared fragment: header fields of each deduplicated card.
SELECT scorecard_id,
       json_extract_string(j, '$.courseId') AS course_id,
       trim(json_extract_string(j, '$.courseName')) AS course_name,
       json_extract_string(j, '$.layoutId') AS layout_id,
       trim(json_extract_string(j, '$.layoutName')) AS layout_name,
       json_extract_string(j, '$.courseName') || ' - ' || json_extract_string(j, '$.layoutName') AS layout_full_name,
       json_extract_string(j, '$.difficulty') AS difficulty,
       timezone('UTC', try_cast(json_extract_string(j, '$.startDate.iso') AS TIMESTAMPTZ)) AS start_date,
       json_extract_string(j, '$.createdBy.objectId') AS created_by_user_id,
       CASE WHEN json_type(j, '$.holes') = 'ARRAY' THEN json_array_length(j, '$.holes')::INTEGER END AS hole_count,
       try_cast(json_extract_string(j, '$.isFinished') AS BOOLEAN) AS is_finished,
       coalesce(try_cast(json_extract_string(j, '$.isDeleted') AS BOOLEAN), false) AS is_deleted,
       try_cast(json_extract_string(j, '$.startingHoleIndex') AS INTEGER) AS starting_hole_index,
       step_count, floors_ascended, floors_descended, total_distance,
       coalesce(json_extract_string(j, '$.courseId'), trim(json_extract_string(j, '$.courseName'))) AS course_key,
       j
FROM ({{deduped_cards}}) d
