SELECT count(*) AS invalid_count FROM invalid_data
