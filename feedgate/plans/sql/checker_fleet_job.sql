-- with: changes, errors, verdicts
SELECT topic AS task_id,
       table_count,
       count(msg_id) AS processed_count,
       count(*) FILTER (success) AS valid_count,
       count(*) FILTER (NOT success) AS invalid_count,
       max(received_at) AS last_received_at
FROM (SELECT topic, count(*) AS table_count FROM first_settings WHERE enabled AND topic IS NOT NULL GROUP BY topic)
LEFT JOIN verdicts USING (topic)
GROUP BY topic, table_count
