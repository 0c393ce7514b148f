-- Per played hole: fairway hits and attempts, greens in regulation, parked, circle putting, made-from.
WITH p AS ({{played_hole_rows}}),
t AS ({{fct_throw}}),
s AS (
    SELECT t.entry_id, t.hole_number,
           count(*) AS throws,
           count(*) FILTER (WHERE 
               (p.par <= 3 AND throw_number = 1 AND throw_to IS NOT NULL AND throw_to NOT IN ('Out of Bounds', 'Off Fairway'))
               OR (p.par = 4 AND throw_number = 1 AND throw_type IN ('Teeshot', 'Fairway', 'Approach')
                   AND throw_to IS NOT NULL AND throw_to NOT IN ('Out of Bounds', 'Off Fairway'))
               OR (p.par = 4 AND throw_number = 2 AND throw_type IN ('Teeshot', 'Fairway', 'Approach')
                   AND throw_to IN ('Circle 2', 'Circle 1', 'Basket'))
               OR (p.par >= 5 AND throw_number BETWEEN 1 AND 2 AND throw_type IN ('Teeshot', 'Fairway', 'Approach')
                   AND throw_to IS NOT NULL AND throw_to NOT IN ('Out of Bounds', 'Off Fairway'))
               OR (p.par >= 5 AND throw_number = 3 AND throw_type IN ('Teeshot', 'Fairway', 'Approach')
                   AND throw_to IN ('Circle 2', 'Circle 1', 'Basket'))) AS fairway_hits,
           count(*) FILTER (WHERE (p.par <= 3 AND throw_number = 1)
                    OR (p.par = 4 AND throw_number BETWEEN 1 AND 2 AND throw_type IN ('Teeshot', 'Fairway', 'Approach'))
                    OR (p.par >= 5 AND throw_number BETWEEN 1 AND 3 AND throw_type IN ('Teeshot', 'Fairway', 'Approach'))) AS fairway_attempts,
           count(*) FILTER (WHERE throw_number < p.par AND (throw_from IN ('Circle 2', 'Circle 1') OR throw_to = 'Basket')) AS gir_c2,
           count(*) FILTER (WHERE throw_number < p.par AND (throw_from = 'Circle 1' OR throw_to = 'Basket')) AS gir_c1,
           count(*) FILTER (WHERE throw_number < p.par AND made_from = 'Tap In') AS parked,
           count(*) FILTER (WHERE throw_from = 'Circle 1' AND throw_to = 'Basket') AS c1_putts_made,
           count(*) FILTER (WHERE throw_from = 'Circle 1') AS c1_putts_attempted,
           count(*) FILTER (WHERE throw_from = 'Circle 1' AND throw_to = 'Basket' AND made_from <> 'Tap In') AS c1x_putts_made,
           count(*) FILTER (WHERE throw_from = 'Circle 1' AND made_from IS DISTINCT FROM 'Tap In') AS c1x_putts_attempted,
           count(*) FILTER (WHERE throw_from = 'Circle 2' AND throw_to = 'Basket') AS c2_putts_made,
           count(*) FILTER (WHERE throw_from = 'Circle 2') AS c2_putts_attempted,
           arg_max(distance_ft, throw_number) FILTER (WHERE distance_ft IS NOT NULL) AS distance_made_from,
           arg_max(made_from, throw_number) FILTER (WHERE made_from IS NOT NULL) AS zone_made_from
    FROM t JOIN p ON p.entry_id = t.entry_id AND p.hole_number = t.hole_number
    GROUP BY t.entry_id, t.hole_number
)
SELECT p.entry_id, p.hole_number::INTEGER AS hole_number, p.par, coalesce(s.throws, 0) > 0 AS has_throwing_stats,
       s.fairway_hits::INTEGER AS fairway_hits, s.fairway_attempts::INTEGER AS fairway_attempts,
       s.gir_c2::INTEGER AS gir_c2, s.gir_c1::INTEGER AS gir_c1, s.parked::INTEGER AS parked,
       s.c1_putts_made::INTEGER AS c1_putts_made, s.c1_putts_attempted::INTEGER AS c1_putts_attempted,
       s.c1x_putts_made::INTEGER AS c1x_putts_made, s.c1x_putts_attempted::INTEGER AS c1x_putts_attempted,
       s.c2_putts_made::INTEGER AS c2_putts_made, s.c2_putts_attempted::INTEGER AS c2_putts_attempted,
       s.distance_made_from, s.zone_made_from
FROM p LEFT JOIN s ON s.entry_id = p.entry_id AND s.hole_number = p.hole_number
