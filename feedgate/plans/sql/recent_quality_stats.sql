SELECT stat_date, stat_hour, table_name,
       CAST(row_number() OVER (ORDER BY stat_date DESC, stat_hour DESC, table_name) AS INTEGER) AS line_no,
       total_count, invalid_count, valid_count, invalid_rate
FROM quality_stats
QUALIFY line_no <= 10
