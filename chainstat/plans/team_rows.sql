-- Shared fragment: one row per entry with two or more distinct players, with its team id and name.
WITH p AS ({{participant_rows}}),
per_entry AS (
    SELECT scorecard_id, entry_id, any_value(entry_updated_at) AS entry_updated_at, any_value(start_date) AS start_date,
           list_sort(list_distinct(list(player_id))) AS members,
           list_sort(list_distinct(list(coalesce(first_name, display_name)))) AS names
    FROM p GROUP BY scorecard_id, entry_id
)
SELECT scorecard_id, entry_id, entry_updated_at, start_date, members,
       array_to_string(members, '_') AS team_id, array_to_string(names, ' + ') AS team_name
FROM per_entry WHERE len(members) >= 2
