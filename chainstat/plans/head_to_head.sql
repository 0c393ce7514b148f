-- For every pair of competitors who played the same card: meetings, wins, ties, strokes, mean score and rating.
WITH f AS (SELECT * FROM ({{finished_rounds}}) x WHERE round_score IS NOT NULL),
one AS (SELECT * FROM f QUALIFY row_number() OVER (PARTITION BY scorecard_id, competitor_id ORDER BY entry_id) = 1),
pairs AS (
    SELECT a.competitor_id AS player_a, b.competitor_id AS player_b, a.round_score AS sa, b.round_score AS sb,
           a.round_strokes AS ta, b.round_strokes AS tb, a.round_rating AS ra, b.round_rating AS rb
    FROM one a JOIN one b ON a.scorecard_id = b.scorecard_id AND a.competitor_id < b.competitor_id
)
SELECT player_a, player_b, count(*) AS meetings, count_if(sa < sb) AS a_wins, count_if(sb < sa) AS b_wins,
       count_if(sa = sb) AS ties, count_if(sa < sb) * 100.0 / count(*) AS a_win_pct,
       sum(ta)::BIGINT AS a_strokes, sum(tb)::BIGINT AS b_strokes, avg(sa) AS a_mean_score, avg(sb) AS b_mean_score,
       avg(ra) AS a_mean_rating, avg(rb) AS b_mean_rating
FROM pairs GROUP BY player_a, player_b
