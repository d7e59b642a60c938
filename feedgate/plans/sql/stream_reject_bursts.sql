-- with: changes, errors, verdicts
SELECT table_name, field_name, min(received_at) AS first_at, max(received_at) AS last_at, count(*) AS reject_count
FROM (SELECT *, count(*) FILTER (received_at > previous_at + INTERVAL 30 MINUTES)
                    OVER (PARTITION BY table_name, field_name ORDER BY received_at) AS burst_no
      FROM (SELECT *, lag(received_at) OVER (PARTITION BY table_name, field_name ORDER BY received_at) AS previous_at
            FROM failures))
GROUP BY table_name, field_name, burst_no
