-- Per competitor and month: rating and change, rounds, ratings, new layout records, aces and shares.
WITH f AS ({{finished_rounds}}),
h AS ({{finished_holes}}),
per_round AS (
    SELECT entry_id, count_if(strokes = 1) AS aces, count_if(hole_score <= -1 AND strokes <> 1) AS birdies,
           count(*) AS holes, count_if(hole_score > 0) AS over
    FROM h GROUP BY entry_id
),
r AS (
    SELECT f.*, strftime(start_date, '%Y-%m') AS month,
           min(round_score) OVER (PARTITION BY competitor_id, layout_key ORDER BY start_date ASC NULLS FIRST, entry_id
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_best,
           coalesce(p.aces, 0) AS aces, coalesce(p.birdies, 0) AS birdies, coalesce(p.holes, 0) AS n_holes,
           coalesce(p.over, 0) AS over
    FROM f LEFT JOIN per_round p USING (entry_id)
),
monthly AS (
    SELECT competitor_id, month, count(*) AS rounds, avg(round_rating) AS mean_rating, max(round_rating) AS best_rating,
           coalesce(count_if(round_score < prev_best), 0) AS new_records, sum(aces)::BIGINT AS aces,
           coalesce(sum(birdies) * 100.0 / nullif(sum(n_holes), 0), 0) AS birdie_pct,
           count_if(over = 0) AS bogeyless_rounds
    FROM r GROUP BY competitor_id, month
),
hist AS (
    SELECT competitor_id, strftime(rating_date, '%Y-%m') AS month, arg_max(rating, rating_date) AS rating
    FROM ({{player_rating_history}}) x GROUP BY ALL
),
j AS (SELECT m.*, h.rating FROM monthly m LEFT JOIN hist h USING (competitor_id, month))
SELECT competitor_id, month, rating,
       rating - lag(rating) OVER (PARTITION BY competitor_id ORDER BY month ASC NULLS FIRST) AS rating_change,
       rounds, mean_rating, best_rating, new_records, aces, birdie_pct, bogeyless_rounds
FROM j
