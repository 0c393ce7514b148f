-- Per competitor and layout: the best score on each hole played there, and their sum.
WITH h AS ({{finished_holes}}),
best AS (
    SELECT competitor_id, layout_key, hole_number, min(hole_score) AS best FROM h GROUP BY ALL
),
rounds AS (SELECT competitor_id, layout_key, count(DISTINCT entry_id) AS rounds FROM h GROUP BY ALL)
SELECT b.competitor_id, b.layout_key, r.rounds, count(*)::INTEGER AS holes, sum(best)::BIGINT AS power_score,
       map(list(hole_number ORDER BY hole_number), list(best ORDER BY hole_number)) AS hole_scores
FROM best b JOIN rounds r USING (competitor_id, layout_key)
WHERE r.rounds >= 1
GROUP BY b.competitor_id, b.layout_key, r.rounds
