-- One row per layout key with its course, layout type and most common hole count.
WITH c AS (
    SELECT *, coalesce(layout_id, layout_full_name) AS layout_key
    FROM ({{card_headers}}) h WHERE course_key IS NOT NULL
),
k AS (SELECT * FROM c WHERE layout_key IS NOT NULL),
variants AS (
    SELECT layout_key, course_key, layout_name, layout_full_name,
           count(DISTINCT scorecard_id) AS n, max(start_date) AS last_played
    FROM k GROUP BY layout_key, course_key, layout_name, layout_full_name
),
winner AS (
    SELECT * FROM variants
    QUALIFY row_number() OVER (PARTITION BY layout_key
                               ORDER BY n DESC, last_played DESC NULLS LAST, layout_full_name ASC NULLS LAST) = 1
),
counts AS (
    SELECT layout_key, hole_count, count(*) AS n FROM k WHERE hole_count IS NOT NULL GROUP BY layout_key, hole_count
),
modal AS (
    SELECT layout_key, hole_count FROM counts
    QUALIFY row_number() OVER (PARTITION BY layout_key ORDER BY n DESC, hole_count ASC) = 1
),
ids AS (SELECT layout_key, max(layout_id) AS layout_id FROM k GROUP BY layout_key),
named AS (
    SELECT w.*, CASE WHEN layout_name LIKE '% to %'
                     THEN [split_part(layout_name, ' to ', 1), split_part(layout_name, ' to ', 2)]
                     ELSE [layout_name] END AS parts
    FROM winner w
),
typed AS (
    SELECT layout_key, list_transform(parts, lambda p: CASE
        WHEN p ILIKE '%main%' THEN 'Main' WHEN p ILIKE '%white%' THEN 'White' WHEN p ILIKE '%blue%' THEN 'Blue'
        WHEN p ILIKE '%red%' THEN 'Red' WHEN p ILIKE '%black%' THEN 'Black' WHEN p ILIKE '%green%' THEN 'Green'
        WHEN p ILIKE '%gold%' THEN 'Gold' WHEN p ILIKE '%long%' THEN 'Long' WHEN p ILIKE '%short%' THEN 'Short'
        WHEN p ILIKE '%front%' THEN 'Front 9' WHEN p ILIKE '%back%' THEN 'Back 9' WHEN p ILIKE '%league%' THEN 'League'
        WHEN p ILIKE '%hybrid%' THEN 'Hybrid' WHEN p ILIKE '%championship%' THEN 'Championship'
        WHEN p ILIKE '%pro%' THEN 'Pro' WHEN p ILIKE '%object%' THEN 'Object'
        WHEN p ILIKE '%current%' OR p ILIKE '%18%' OR p ILIKE '%permanent%' OR p ILIKE '%course%' THEN 'Main'
        WHEN p ILIKE '%9%' THEN '9'
        WHEN p LIKE '%OG %' OR p LIKE '% OG%' OR p ILIKE '%original%' THEN 'Original'
        WHEN p ILIKE '%custom%' THEN 'Custom'
        ELSE 'Other' END) AS types
    FROM named
)
SELECT w.layout_key, i.layout_id, w.course_key, w.layout_name, w.layout_full_name,
       array_to_string(t.types, ' to ') AS layout_type, m.hole_count, i.layout_id IS NULL AS is_custom
FROM winner w JOIN ids i USING (layout_key) JOIN typed t USING (layout_key) LEFT JOIN modal m USING (layout_key)
