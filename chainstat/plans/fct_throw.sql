-- One row per throw of a played hole: origin, destination, type, result at stake, feet and made-from band.
WITH p AS ({{played_hole_rows}}),
t AS (
    SELECT entry_id, hole_number, par, unnest(json_extract(hs, '$.holeThrows[*]')) AS t,
           generate_subscripts(json_extract(hs, '$.holeThrows[*]'), 1) AS throw_number
    FROM p WHERE json_type(hs, '$.holeThrows') = 'ARRAY'
),
z AS (
    SELECT *, CASE json_extract_string(t, '$.landingZone')
                  WHEN 'teePad' THEN 'Tee Pad' WHEN 'ob' THEN 'Out of Bounds' WHEN 'offFairway' THEN 'Off Fairway'
                  WHEN 'center' THEN 'Fairway' WHEN 'circle2' THEN 'Circle 2' WHEN 'circle1' THEN 'Circle 1'
                  WHEN 'basket' THEN 'Basket' END AS throw_to,
              nullif(round(try_cast(json_extract_string(t, '$.distance') AS DOUBLE) * 3.28084), 0) AS distance_ft
    FROM t
),
f AS (
    SELECT *, coalesce(lag(throw_to) OVER (PARTITION BY entry_id, hole_number ORDER BY throw_number), 'Tee Pad') AS throw_from
    FROM z
),
k AS (
    SELECT *, sum(CASE WHEN throw_from = 'Fairway' THEN 1 ELSE 0 END)
                  OVER (PARTITION BY entry_id, hole_number ORDER BY throw_number ROWS UNBOUNDED PRECEDING) AS fairway_k
    FROM f
)
SELECT entry_id, hole_number::INTEGER AS hole_number, throw_number::INTEGER AS throw_number, throw_from, throw_to,
       CASE WHEN throw_from = 'Tee Pad' THEN 'Teeshot' WHEN throw_from = 'Out of Bounds' THEN 'Penalty'
            WHEN throw_from = 'Off Fairway' THEN 'Scramble' WHEN throw_from IN ('Circle 1', 'Circle 2') THEN 'Putt'
            WHEN throw_from = 'Fairway' AND par - fairway_k >= 4 THEN 'Fairway'
            WHEN throw_from = 'Fairway' THEN 'Approach' END AS throw_type,
       CASE WHEN throw_number = 1 THEN 'Ace'
            ELSE ['Condor', 'Albatross', 'Eagle', 'Birdie', 'Par', 'Bogey', 'Double Bogey', 'Triple Bogey',
                  'Quadruple Bogey+'][CASE WHEN throw_number - par BETWEEN -4 AND 4 THEN throw_number - par + 5 END] END AS throw_for,
       distance_ft,
       CASE WHEN throw_to = 'Basket' THEN
           CASE WHEN throw_from = 'Circle 1' AND distance_ft < 11 THEN 'Tap In'
                WHEN throw_from = 'Circle 1' AND distance_ft < 22 THEN 'C1 Middle'
                WHEN throw_from = 'Circle 1' THEN 'C1 Long'
                WHEN throw_from = 'Circle 2' AND distance_ft < 44 THEN 'C2 Short'
                WHEN throw_from = 'Circle 2' AND distance_ft < 55 THEN 'C2 Middle'
                WHEN throw_from = 'Circle 2' THEN 'C2 Long'
                ELSE throw_from END END AS made_from
FROM k
