-- Rows per (user, snapshot file) of the raw table, plus one total row with NULL keys.
SELECT user_name, file_name, count(*)::BIGINT AS rows
FROM card_loads
GROUP BY user_name, file_name
UNION ALL
SELECT NULL, NULL, count(*)::BIGINT FROM card_loads
