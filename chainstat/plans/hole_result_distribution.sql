-- Per layout and hole: counts and shares of scores from eagle or better to triple or worse.
WITH h AS ({{finished_holes}}),
g AS (
    SELECT layout_key, hole_number, count(*) AS plays,
           count_if(hole_score <= -2) AS eagle_plus, count_if(hole_score = -1) AS birdie,
           count_if(hole_score = 0) AS par, count_if(hole_score = 1) AS bogey,
           count_if(hole_score = 2) AS double, count_if(hole_score >= 3) AS triple_plus
    FROM h GROUP BY ALL
)
SELECT *, eagle_plus * 100.0 / plays AS eagle_plus_pct, birdie * 100.0 / plays AS birdie_pct,
       par * 100.0 / plays AS par_pct, bogey * 100.0 / plays AS bogey_pct, double * 100.0 / plays AS double_pct,
       triple_plus * 100.0 / plays AS triple_plus_pct
FROM g
