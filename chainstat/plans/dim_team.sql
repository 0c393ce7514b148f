-- One row per set of two or more players who scored as one entry.
WITH t AS ({{team_rows}})
SELECT team_id, team_name,
       CASE len(members) WHEN 2 THEN 'Doubles' WHEN 3 THEN 'Triples' ELSE 'Team' END AS team_type,
       len(members)::INTEGER AS members
FROM t
QUALIFY row_number() OVER (PARTITION BY team_id ORDER BY entry_updated_at DESC NULLS LAST, start_date DESC NULLS LAST) = 1
