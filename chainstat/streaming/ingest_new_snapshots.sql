-- After any number of incremental runs, the raw table holds every input row whose text is valid JSON.
SELECT raw_data, user_name, file_name, loaded_at FROM card_loads WHERE json_valid(raw_data)
