-- One row per player: the most used name variant, and for guests the account that created them.
WITH p AS ({{participant_rows}}),
variants AS (
    SELECT player_id, full_name, first_name, last_name, display_name, username, is_account, is_deleted,
           count(DISTINCT scorecard_id) AS n, max(start_date) AS last_played
    FROM p GROUP BY ALL
),
winner AS (
    SELECT * FROM variants
    QUALIFY row_number() OVER (PARTITION BY player_id
                               ORDER BY n DESC, last_played DESC NULLS LAST, display_name ASC NULLS LAST) = 1
),
first_card AS (
    SELECT player_id, created_by_user_id FROM p
    QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY start_date ASC NULLS LAST, scorecard_id ASC) = 1
)
SELECT w.player_id, w.full_name, w.first_name, w.last_name, w.display_name, w.username, w.is_account, w.is_deleted,
       CASE WHEN NOT w.is_account AND f.created_by_user_id IN (SELECT player_id FROM winner)
            THEN f.created_by_user_id END AS created_by_player_id
FROM winner w JOIN first_card f USING (player_id)
