-- with: changes, errors, verdicts
SELECT topic,
       count(*) AS processed_count,
       count(*) FILTER (success) AS valid_count,
       count(*) FILTER (NOT success) AS invalid_count,
       max(received_at) AS last_received_at
FROM verdicts
GROUP BY topic
