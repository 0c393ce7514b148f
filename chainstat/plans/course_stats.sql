-- Per layout: size, par, rounds, players, score spread, best nines, aces, result shares and rates.
WITH f AS ({{finished_rounds}}),
h AS ({{finished_holes}}),
nines AS (
    SELECT entry_id,
           CASE WHEN count(DISTINCT hole_number) FILTER (WHERE hole_number BETWEEN 1 AND 9) = 9
                THEN sum(coalesce(hole_score, 0)) FILTER (WHERE hole_number BETWEEN 1 AND 9) END AS front_9,
           CASE WHEN count(DISTINCT hole_number) FILTER (WHERE hole_number BETWEEN 10 AND 18) = 9
                THEN sum(coalesce(hole_score, 0)) FILTER (WHERE hole_number BETWEEN 10 AND 18) END AS back_9,
           count_if(strokes = 1) AS aces, count_if(hole_score = -1 AND strokes <> 1) AS birdies,
           count_if(hole_score = 1 AND strokes <> 1) AS bogeys, count(*) AS holes, count_if(hole_score > 0) AS over
    FROM h GROUP BY entry_id
),
bounce AS (
    SELECT b.entry_id, count(*) AS after_over, count_if(b.hole_score < 0) AS bounced
    FROM h a JOIN h b ON b.entry_id = a.entry_id AND b.hole_number = a.hole_number + 1
    WHERE a.hole_score > 0 GROUP BY b.entry_id
),
r AS (
    SELECT f.layout_key, f.competitor_id, f.card_par, f.round_score, n.front_9, n.back_9,
           coalesce(n.aces, 0) AS aces, coalesce(n.birdies, 0) AS birdies, coalesce(n.bogeys, 0) AS bogeys,
           coalesce(n.holes, 0) AS holes, coalesce(n.over, 0) AS over,
           coalesce(b.after_over, 0) AS after_over, coalesce(b.bounced, 0) AS bounced
    FROM f LEFT JOIN nines n USING (entry_id) LEFT JOIN bounce b USING (entry_id)
),
agg AS (
    SELECT layout_key, median(card_par)::DOUBLE AS par, count(*) AS rounds, count(DISTINCT competitor_id) AS players,
           min(round_score) AS best_score, avg(round_score) AS mean_score, max(round_score) AS worst_score,
           min(front_9)::BIGINT AS best_front_9, min(back_9)::BIGINT AS best_back_9, sum(aces)::BIGINT AS aces,
           coalesce(sum(birdies) * 100.0 / nullif(sum(holes), 0), 0) AS birdie_pct,
           coalesce(sum(bogeys) * 100.0 / nullif(sum(holes), 0), 0) AS bogey_pct,
           count_if(over = 0) * 100.0 / count(*) AS bogeyless_pct,
           coalesce(sum(bounced) * 100.0 / nullif(sum(after_over), 0), 0) AS bounce_back_pct
    FROM r GROUP BY layout_key
),
dl AS ({{dim_layout}}),
dc AS ({{dim_course}})
SELECT a.layout_key, dl.hole_count, dc.difficulty, a.par, a.rounds, a.players, a.best_score, a.mean_score,
       a.worst_score, a.best_front_9, a.best_back_9, a.aces, a.birdie_pct, a.bogey_pct, a.bogeyless_pct,
       a.bounce_back_pct
FROM agg a LEFT JOIN dl USING (layout_key) LEFT JOIN dc ON dc.course_key = dl.course_key
