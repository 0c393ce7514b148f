-- Mean of each competitor's last 20 rated rounds, at each day's last rated round.
WITH rated AS (
    SELECT competitor_id, entry_id, start_date, round_rating FROM ({{finished_rounds}}) f WHERE round_rating IS NOT NULL
),
w AS (
    SELECT *, avg(round_rating) OVER win AS rating, count(*) OVER win AS rounds
    FROM rated
    WINDOW win AS (PARTITION BY competitor_id ORDER BY start_date ASC NULLS FIRST, entry_id
                   ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
)
SELECT competitor_id, start_date::DATE AS rating_date, rating, rounds::INTEGER AS rounds
FROM w
QUALIFY row_number() OVER (PARTITION BY competitor_id, start_date::DATE
                           ORDER BY start_date DESC NULLS LAST, entry_id DESC) = 1
