-- One row per tee version from course_holes with its canonical id; status and type in sentence case.
WITH v AS (
    SELECT tee_version, tee_status, tee_type, tee_latitude, tee_longitude, count(DISTINCT scorecard_id) AS n,
           max(start_date) AS last_played
    FROM course_holes GROUP BY ALL
),
w AS (
    SELECT * FROM v
    QUALIFY row_number() OVER (PARTITION BY tee_version ORDER BY n DESC, last_played DESC NULLS LAST, tee_status NULLS LAST,
                               tee_type NULLS LAST, tee_latitude NULLS LAST, tee_longitude NULLS LAST) = 1
)
SELECT w.tee_version, c.canonical_tee_id AS tee_id,
       upper(substr(tee_status, 1, 1)) || lower(substr(tee_status, 2)) AS tee_status,
       upper(substr(tee_type, 1, 1)) || lower(substr(tee_type, 2)) AS tee_type,
       tee_latitude AS latitude, tee_longitude AS longitude
FROM w LEFT JOIN canonical_tee_ids c USING (tee_version)
