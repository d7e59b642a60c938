-- with: changes, errors, verdicts
SELECT stage, count(*) AS message_count FROM verdicts GROUP BY stage
