SELECT id, record_key, table_name, log_timestamp,
       count(*) OVER copies AS copy_count,
       max(log_timestamp) OVER copies AS last_logged_at
FROM invalid_data
WINDOW copies AS (PARTITION BY record_key, raw_data)
QUALIFY id = min(id) OVER copies
