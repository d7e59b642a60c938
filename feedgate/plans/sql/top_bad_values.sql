-- with: changes, errors, verdicts
SELECT table_name, field_name,
       CAST(row_number() OVER most_first AS INTEGER) AS line_no,
       bad_value,
       count(*) AS message_count,
       count(DISTINCT database_name) AS database_count
FROM failures
GROUP BY table_name, field_name, bad_value
WINDOW most_first AS (PARTITION BY table_name, field_name ORDER BY count(*) DESC, bad_value)
QUALIFY line_no <= 5
