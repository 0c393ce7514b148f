-- Career statistics per competitor, with the share of rated rounds in each rating division.
WITH f AS ({{finished_rounds}}),
h AS (SELECT competitor_id, count(*) AS holes, sum(strokes)::BIGINT AS strokes FROM ({{finished_holes}}) x GROUP BY 1),
r AS (
    SELECT competitor_id, count(*) AS rounds, count(DISTINCT course_key) AS courses, avg(round_score) AS mean_score,
           avg(round_rating) AS mean_rating, median(round_rating) AS median_rating, max(round_rating) AS best_rating,
           min(round_rating) AS worst_rating, stddev_samp(round_rating) AS rating_stddev
    FROM f GROUP BY 1
),
b AS (
    SELECT f.competitor_id, rb.division,
           coalesce(count_if(round(f.round_rating) >= coalesce(rb.min_rating, -1e18)
                             AND round(f.round_rating) <= coalesce(rb.max_rating, 1e18)) * 100.0
                    / nullif(count(f.round_rating), 0), 0) AS pct
    FROM f CROSS JOIN rating_bands rb GROUP BY ALL
),
m AS (SELECT competitor_id, map(list(division ORDER BY division), list(pct ORDER BY division)) AS division_pct FROM b GROUP BY 1)
SELECT r.competitor_id, r.rounds, h.holes, h.strokes, r.courses, r.mean_score, r.mean_rating, r.median_rating,
       r.best_rating, r.worst_rating, r.rating_stddev, m.division_pct
FROM r LEFT JOIN h USING (competitor_id) LEFT JOIN m USING (competitor_id)
