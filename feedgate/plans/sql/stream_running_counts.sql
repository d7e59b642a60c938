-- with: changes, errors, verdicts
SELECT if(success, 'valid', 'invalid') AS status, count(*) AS message_count FROM verdicts GROUP BY status
