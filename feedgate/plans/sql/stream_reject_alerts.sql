-- with: changes, errors, verdicts
SELECT topic,
       window_start,
       window_start + INTERVAL 6 HOURS AS window_end,
       count(*) AS total_count,
       count(*) FILTER (NOT success) AS invalid_count,
       invalid_count >= 5 AND invalid_count * 10 >= total_count * 3 AS alert
FROM (SELECT topic, success, date_trunc('hour', received_at) - to_hours(unnest(range(6))) AS window_start FROM verdicts)
GROUP BY topic, window_start
