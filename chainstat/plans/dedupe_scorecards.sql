-- One scorecard per id: copy groups merged, the first-loaded group kept.
WITH d AS ({{deduped_cards}})
SELECT scorecard_id,
       try_cast(json_extract_string(j, '$.version') AS INTEGER) AS version,
       timezone('UTC', try_cast(json_extract_string(j, '$.updatedAt') AS TIMESTAMPTZ)) AS updated_at,
       step_count, floors_ascended, floors_descended, total_distance, notes, loaded_at,
       json_extract_string(j, '$.courseId') AS course_id,
       json_extract_string(j, '$.layoutId') AS layout_id,
       timezone('UTC', try_cast(json_extract_string(j, '$.startDate.iso') AS TIMESTAMPTZ)) AS start_date,
       try_cast(json_extract_string(j, '$.isFinished') AS BOOLEAN) AS is_finished,
       coalesce(try_cast(json_extract_string(j, '$.isDeleted') AS BOOLEAN), false) AS is_deleted
FROM d
