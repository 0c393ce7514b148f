-- Sorted choices for the search filters over finished rounds: competitor names, course names, layout names.
WITH f AS ({{finished_rounds}}),
dp AS ({{dim_player}}),
dt AS ({{dim_team}}),
names AS (
    SELECT coalesce(dp.first_name, dp.display_name) AS competitor_name, dp.player_id AS competitor_id FROM dp
    UNION ALL
    SELECT team_name, team_id FROM dt
),
vals AS (
    SELECT DISTINCT 'player' AS kind, n.competitor_name AS value
    FROM (SELECT DISTINCT competitor_id FROM f) c JOIN names n USING (competitor_id)
    UNION
    SELECT DISTINCT 'course', dc.course_name FROM (SELECT DISTINCT course_key FROM f) c JOIN ({{dim_course}}) dc USING (course_key)
    UNION
    SELECT DISTINCT 'layout', dl.layout_name FROM (SELECT DISTINCT layout_key FROM f) c JOIN ({{dim_layout}}) dl USING (layout_key)
)
SELECT kind, value, (row_number() OVER (PARTITION BY kind ORDER BY value))::INTEGER AS ordinal
FROM vals WHERE value IS NOT NULL
