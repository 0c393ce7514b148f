-- One wide row per round on a finished card (deleted cards included): context, score, strokes and
-- results of holes 1 to 27, result tallies and throwing totals.
WITH r AS (SELECT * FROM ({{round_rows}}) x WHERE is_finished),
p AS ({{played_hole_rows}}),
ts AS ({{throwing_stats}}),
dc AS ({{dim_course}}),
dl AS ({{dim_layout}}),
dp AS ({{dim_player}}),
dt AS ({{dim_team}}),
who AS (
    SELECT player_id AS competitor_id, full_name AS player, username, is_account FROM dp
    UNION ALL SELECT team_id, team_name, NULL, NULL FROM dt
),
ph AS (
    SELECT p.entry_id, p.hole_number, p.strokes, p.strokes - p.par AS hole_score,
           CASE WHEN p.strokes = 1 THEN 'Ace'
                ELSE ['Condor', 'Albatross', 'Eagle', 'Birdie', 'Par', 'Bogey', 'Double Bogey', 'Triple Bogey',
                      'Quadruple Bogey+'][CASE WHEN p.strokes - p.par BETWEEN -4 AND 4 THEN p.strokes - p.par + 5 END] END AS result,
           ts.fairway_hits, ts.fairway_attempts, ts.gir_c2, ts.gir_c1, ts.parked, ts.c1_putts_made, ts.c1_putts_attempted, ts.c1x_putts_made, ts.c1x_putts_attempted, ts.c2_putts_made, ts.c2_putts_attempted
    FROM p LEFT JOIN ts ON ts.entry_id = p.entry_id AND ts.hole_number = p.hole_number
),
h AS (
    SELECT entry_id,
           CASE WHEN count(*) FILTER (WHERE hole_number BETWEEN 1 AND 9) > 0
                THEN coalesce(sum(hole_score) FILTER (WHERE hole_number BETWEEN 1 AND 9), 0) END AS front_9,
           CASE WHEN count(*) FILTER (WHERE hole_number BETWEEN 10 AND 18) > 0
                THEN coalesce(sum(hole_score) FILTER (WHERE hole_number BETWEEN 10 AND 18), 0) END AS back_9,
           count(*) AS holes_played,
           max(CASE WHEN hole_number = 1 THEN strokes END) AS hole_1,
           max(CASE WHEN hole_number = 2 THEN strokes END) AS hole_2,
           max(CASE WHEN hole_number = 3 THEN strokes END) AS hole_3,
           max(CASE WHEN hole_number = 4 THEN strokes END) AS hole_4,
           max(CASE WHEN hole_number = 5 THEN strokes END) AS hole_5,
           max(CASE WHEN hole_number = 6 THEN strokes END) AS hole_6,
           max(CASE WHEN hole_number = 7 THEN strokes END) AS hole_7,
           max(CASE WHEN hole_number = 8 THEN strokes END) AS hole_8,
           max(CASE WHEN hole_number = 9 THEN strokes END) AS hole_9,
           max(CASE WHEN hole_number = 10 THEN strokes END) AS hole_10,
           max(CASE WHEN hole_number = 11 THEN strokes END) AS hole_11,
           max(CASE WHEN hole_number = 12 THEN strokes END) AS hole_12,
           max(CASE WHEN hole_number = 13 THEN strokes END) AS hole_13,
           max(CASE WHEN hole_number = 14 THEN strokes END) AS hole_14,
           max(CASE WHEN hole_number = 15 THEN strokes END) AS hole_15,
           max(CASE WHEN hole_number = 16 THEN strokes END) AS hole_16,
           max(CASE WHEN hole_number = 17 THEN strokes END) AS hole_17,
           max(CASE WHEN hole_number = 18 THEN strokes END) AS hole_18,
           max(CASE WHEN hole_number = 19 THEN strokes END) AS hole_19,
           max(CASE WHEN hole_number = 20 THEN strokes END) AS hole_20,
           max(CASE WHEN hole_number = 21 THEN strokes END) AS hole_21,
           max(CASE WHEN hole_number = 22 THEN strokes END) AS hole_22,
           max(CASE WHEN hole_number = 23 THEN strokes END) AS hole_23,
           max(CASE WHEN hole_number = 24 THEN strokes END) AS hole_24,
           max(CASE WHEN hole_number = 25 THEN strokes END) AS hole_25,
           max(CASE WHEN hole_number = 26 THEN strokes END) AS hole_26,
           max(CASE WHEN hole_number = 27 THEN strokes END) AS hole_27,
           max(CASE WHEN hole_number = 1 THEN result END) AS result_1,
           max(CASE WHEN hole_number = 2 THEN result END) AS result_2,
           max(CASE WHEN hole_number = 3 THEN result END) AS result_3,
           max(CASE WHEN hole_number = 4 THEN result END) AS result_4,
           max(CASE WHEN hole_number = 5 THEN result END) AS result_5,
           max(CASE WHEN hole_number = 6 THEN result END) AS result_6,
           max(CASE WHEN hole_number = 7 THEN result END) AS result_7,
           max(CASE WHEN hole_number = 8 THEN result END) AS result_8,
           max(CASE WHEN hole_number = 9 THEN result END) AS result_9,
           max(CASE WHEN hole_number = 10 THEN result END) AS result_10,
           max(CASE WHEN hole_number = 11 THEN result END) AS result_11,
           max(CASE WHEN hole_number = 12 THEN result END) AS result_12,
           max(CASE WHEN hole_number = 13 THEN result END) AS result_13,
           max(CASE WHEN hole_number = 14 THEN result END) AS result_14,
           max(CASE WHEN hole_number = 15 THEN result END) AS result_15,
           max(CASE WHEN hole_number = 16 THEN result END) AS result_16,
           max(CASE WHEN hole_number = 17 THEN result END) AS result_17,
           max(CASE WHEN hole_number = 18 THEN result END) AS result_18,
           max(CASE WHEN hole_number = 19 THEN result END) AS result_19,
           max(CASE WHEN hole_number = 20 THEN result END) AS result_20,
           max(CASE WHEN hole_number = 21 THEN result END) AS result_21,
           max(CASE WHEN hole_number = 22 THEN result END) AS result_22,
           max(CASE WHEN hole_number = 23 THEN result END) AS result_23,
           max(CASE WHEN hole_number = 24 THEN result END) AS result_24,
           max(CASE WHEN hole_number = 25 THEN result END) AS result_25,
           max(CASE WHEN hole_number = 26 THEN result END) AS result_26,
           max(CASE WHEN hole_number = 27 THEN result END) AS result_27,
           count(*) FILTER (WHERE result = 'Ace') AS aces,
           count(*) FILTER (WHERE result = 'Eagle') AS eagles,
           count(*) FILTER (WHERE result = 'Birdie') AS birdies,
           count(*) FILTER (WHERE result = 'Par') AS pars,
           count(*) FILTER (WHERE result = 'Bogey') AS bogeys,
           count(*) FILTER (WHERE result = 'Double Bogey') AS doubles,
           count(*) FILTER (WHERE result = 'Triple Bogey') AS triples,
           count(*) FILTER (WHERE result = 'Quadruple Bogey+') AS quads_plus,
           coalesce(sum(fairway_hits), 0) AS fairway_hits,
           coalesce(sum(fairway_attempts), 0) AS fairway_attempts,
           coalesce(sum(gir_c2), 0) AS gir_c2,
           coalesce(sum(gir_c1), 0) AS gir_c1,
           coalesce(sum(parked), 0) AS parked,
           coalesce(sum(c1_putts_made), 0) AS c1_putts_made,
           coalesce(sum(c1_putts_attempted), 0) AS c1_putts_attempted,
           coalesce(sum(c1x_putts_made), 0) AS c1x_putts_made,
           coalesce(sum(c1x_putts_attempted), 0) AS c1x_putts_attempted,
           coalesce(sum(c2_putts_made), 0) AS c2_putts_made,
           coalesce(sum(c2_putts_attempted), 0) AS c2_putts_attempted
    FROM ph GROUP BY entry_id
)
SELECT r.entry_id AS round_sk, r.competitor_id AS player_sk, w.player, w.username, w.is_account AS is_account_user,
       r.course_key AS course_sk, dc.course_name, r.layout_key AS layout_sk, dl.layout_full_name AS course_layout_name,
       dl.layout_name, dl.hole_count, r.round_format AS format, r.start_date AS date,
       strftime(r.start_date, '%b %-d, %Y') AS date_formatted, year(r.start_date)::INTEGER AS year,
       month(r.start_date)::INTEGER AS month, day(r.start_date)::INTEGER AS day,
       r.round_strokes AS strokes, r.card_par AS par, r.starting_score + r.round_strokes - r.card_par AS score,
       CASE WHEN r.starting_score + r.round_strokes - r.card_par = 0 THEN 'E'
            WHEN r.starting_score + r.round_strokes - r.card_par > 0 THEN '+' || (r.starting_score + r.round_strokes - r.card_par)::VARCHAR
            WHEN r.starting_score + r.round_strokes - r.card_par < 0 THEN (r.starting_score + r.round_strokes - r.card_par)::VARCHAR END AS score_display,
       round(r.round_rating) AS rating, r.starting_score, h.front_9, h.back_9, coalesce(h.holes_played, 0)::INTEGER AS holes_played,
       h.hole_1, h.hole_2, h.hole_3, h.hole_4, h.hole_5, h.hole_6, h.hole_7, h.hole_8, h.hole_9, h.hole_10, h.hole_11, h.hole_12, h.hole_13, h.hole_14, h.hole_15, h.hole_16, h.hole_17, h.hole_18, h.hole_19, h.hole_20, h.hole_21, h.hole_22, h.hole_23, h.hole_24, h.hole_25, h.hole_26, h.hole_27,
       h.result_1, h.result_2, h.result_3, h.result_4, h.result_5, h.result_6, h.result_7, h.result_8, h.result_9, h.result_10, h.result_11, h.result_12, h.result_13, h.result_14, h.result_15, h.result_16, h.result_17, h.result_18, h.result_19, h.result_20, h.result_21, h.result_22, h.result_23, h.result_24, h.result_25, h.result_26, h.result_27,
       coalesce(h.aces, 0) AS aces, coalesce(h.eagles, 0) AS eagles, coalesce(h.birdies, 0) AS birdies, coalesce(h.pars, 0) AS pars, coalesce(h.bogeys, 0) AS bogeys, coalesce(h.doubles, 0) AS doubles, coalesce(h.triples, 0) AS triples, coalesce(h.quads_plus, 0) AS quads_plus,
       coalesce(h.fairway_hits, 0) AS fairway_hits, coalesce(h.fairway_attempts, 0) AS fairway_attempts, coalesce(h.gir_c2, 0) AS gir_c2, coalesce(h.gir_c1, 0) AS gir_c1, coalesce(h.parked, 0) AS parked, coalesce(h.c1_putts_made, 0) AS c1_putts_made, coalesce(h.c1_putts_attempted, 0) AS c1_putts_attempted, coalesce(h.c1x_putts_made, 0) AS c1x_putts_made, coalesce(h.c1x_putts_attempted, 0) AS c1x_putts_attempted, coalesce(h.c2_putts_made, 0) AS c2_putts_made, coalesce(h.c2_putts_attempted, 0) AS c2_putts_attempted,
       r.entry_created_at AS created_date, r.entry_updated_at AS updated_date
FROM r
LEFT JOIN h ON h.entry_id = r.entry_id
LEFT JOIN dc ON dc.course_key = r.course_key
LEFT JOIN dl ON dl.layout_key = r.layout_key
LEFT JOIN who w ON w.competitor_id = r.competitor_id
