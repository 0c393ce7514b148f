-- One row per target version from course_holes with its canonical id; status and type in sentence case.
WITH v AS (
    SELECT target_version, target_status, target_type, basket_type, basket_manufacturer, target_latitude,
           target_longitude, count(DISTINCT scorecard_id) AS n, max(start_date) AS last_played
    FROM course_holes GROUP BY ALL
),
w AS (
    SELECT * FROM v
    QUALIFY row_number() OVER (PARTITION BY target_version ORDER BY n DESC, last_played DESC NULLS LAST,
                               target_status NULLS LAST, target_type NULLS LAST, basket_type NULLS LAST,
                               basket_manufacturer NULLS LAST, target_latitude NULLS LAST, target_longitude NULLS LAST) = 1
)
SELECT w.target_version, c.canonical_target_id AS target_id,
       upper(substr(target_status, 1, 1)) || lower(substr(target_status, 2)) AS target_status,
       upper(substr(target_type, 1, 1)) || lower(substr(target_type, 2)) AS target_type,
       basket_type, basket_manufacturer, target_latitude AS latitude, target_longitude AS longitude
FROM w LEFT JOIN canonical_target_ids c USING (target_version)
