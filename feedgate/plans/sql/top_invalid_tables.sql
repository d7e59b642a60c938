SELECT table_name,
       count(*) AS invalid_count,
       CAST(row_number() OVER (ORDER BY count(*) DESC, table_name NULLS FIRST) AS INTEGER) AS line_no
FROM invalid_data
GROUP BY table_name
QUALIFY line_no <= 5
