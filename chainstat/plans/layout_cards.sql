-- Shared fragment: deduplicated cards that have a course key and a layout key.
SELECT * FROM (
    SELECT *, coalesce(layout_id, layout_full_name) AS layout_key FROM ({{card_headers}}) h
    WHERE course_key IS NOT NULL
) c WHERE layout_key IS NOT NULL
