-- One summary row over the default round search: counts, means, result tallies and shares.
WITH s AS ({{search_rounds}}),
h AS (SELECT p.* FROM ({{played_hole_rows}}) p JOIN s USING (entry_id)),
r AS (
    SELECT p.hole_number, p.strokes,
           CASE WHEN strokes = 1 THEN 'Ace'
                ELSE ['Condor', 'Albatross', 'Eagle', 'Birdie', 'Par', 'Bogey', 'Double Bogey', 'Triple Bogey',
                      'Quadruple Bogey+'][CASE WHEN strokes - par BETWEEN -4 AND 4 THEN strokes - par + 5 END] END AS result
    FROM h p
),
t AS (
    SELECT count_if(result = 'Ace') AS aces, count_if(result = 'Eagle') AS eagles, count_if(result = 'Birdie') AS birdies,
           count_if(result = 'Par') AS pars, count_if(result = 'Bogey') AS bogeys,
           count_if(result = 'Double Bogey') AS doubles, count_if(result = 'Triple Bogey') AS triples,
           count_if(result = 'Quadruple Bogey+') AS quads, count(*) AS holes, max(hole_number) AS widest
    FROM r
),
m AS (SELECT count(*) AS rounds, avg(round_rating) AS mean_rating, avg(round_score) AS mean_score FROM s)
SELECT m.rounds, m.mean_rating, m.mean_score, coalesce(t.aces, 0) AS aces, coalesce(t.eagles, 0) AS eagles,
       coalesce(t.birdies, 0) AS birdies, coalesce(t.pars, 0) AS pars, coalesce(t.bogeys, 0) AS bogeys,
       coalesce(t.doubles, 0) AS doubles, coalesce(t.triples, 0) AS triples, coalesce(t.quads, 0) AS quads,
       coalesce(t.birdies * 100.0 / nullif(t.holes, 0), 0) AS birdie_pct,
       coalesce(t.pars * 100.0 / nullif(t.holes, 0), 0) AS par_pct,
       coalesce(t.bogeys * 100.0 / nullif(t.holes, 0), 0) AS bogey_pct,
       greatest(coalesce(t.widest, 0), 18)::INTEGER AS card_width
FROM m, t
