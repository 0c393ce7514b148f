-- Team membership: the exact members named in each team id.
WITH t AS (SELECT DISTINCT team_id, members FROM ({{team_rows}}) x),
m AS (SELECT DISTINCT team_id, unnest(string_split(team_id, '_')) AS player_id FROM t),
players AS (SELECT DISTINCT player_id FROM ({{participant_rows}}) p)
SELECT team_id, player_id FROM m WHERE player_id IN (SELECT player_id FROM players)
