-- One row per hole version from course_holes: the attribute variant on most cards, then the latest played.
WITH v AS (
    SELECT hole_version, hole_id, hole_name, hole_number, hole_par, hole_direction, dogleg_count, tee_version,
           target_version, round(hole_distance) AS metres, count(DISTINCT scorecard_id) AS n, max(start_date) AS last_played
    FROM course_holes GROUP BY ALL
)
SELECT hole_version, hole_id, hole_name, hole_number, hole_par AS par, round(metres * 3.28084) AS distance_ft,
       hole_direction AS direction, dogleg_count, tee_version, target_version
FROM v
QUALIFY row_number() OVER (PARTITION BY hole_version ORDER BY n DESC, last_played DESC NULLS LAST, hole_id NULLS LAST,
                           hole_name NULLS LAST, hole_number NULLS LAST, hole_par NULLS LAST, hole_direction NULLS LAST,
                           dogleg_count NULLS LAST, tee_version NULLS LAST, target_version NULLS LAST, metres NULLS LAST) = 1
