SELECT stat_date,
       count(*) AS invalid_count,
       CAST(row_number() OVER (ORDER BY stat_date DESC) AS INTEGER) AS line_no
FROM (SELECT CAST(log_timestamp AS DATE) AS stat_date FROM invalid_data)
GROUP BY stat_date
