-- Per user, the newest snapshot's rows loaded (valid JSON) and rejected.
WITH newest AS (SELECT user_name, max(file_name) AS file_name FROM card_loads GROUP BY user_name)
SELECT c.user_name, c.file_name,
       sum(CASE WHEN json_valid(c.raw_data) THEN 1 ELSE 0 END)::BIGINT AS loaded,
       sum(CASE WHEN json_valid(c.raw_data) THEN 0 ELSE 1 END)::BIGINT AS rejected
FROM card_loads c JOIN newest n ON n.user_name = c.user_name AND n.file_name = c.file_name
GROUP BY c.user_name, c.file_name
