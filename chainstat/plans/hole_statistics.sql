-- Per layout and hole: usual par, plays, mean score and difficulty rank (1 = hardest).
WITH h AS ({{finished_holes}}),
pars AS (
    SELECT layout_key, hole_number, par FROM (
        SELECT layout_key, hole_number, par, count(*) AS n FROM h WHERE par IS NOT NULL GROUP BY ALL
    ) x QUALIFY row_number() OVER (PARTITION BY layout_key, hole_number ORDER BY n DESC, par ASC) = 1
),
g AS (
    SELECT layout_key, hole_number, count(*) AS plays, avg(hole_score) AS mean_score FROM h GROUP BY ALL
)
SELECT g.layout_key, g.hole_number, p.par, g.plays, g.mean_score,
       (dense_rank() OVER (PARTITION BY g.layout_key ORDER BY g.mean_score DESC NULLS LAST))::INTEGER AS difficulty
FROM g LEFT JOIN pars p USING (layout_key, hole_number)
