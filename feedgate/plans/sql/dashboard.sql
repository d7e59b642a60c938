WITH counted AS (
    SELECT 'total' AS section, CAST(NULL AS VARCHAR) AS label, count(*) AS amount FROM invalid_data
    UNION ALL
    SELECT 'opcode', opcode, count(*) FROM invalid_data GROUP BY opcode
    UNION ALL
    SELECT 'table', table_name, count(*) FROM invalid_data GROUP BY table_name
    UNION ALL
    SELECT 'error_type', keyword || '错误', (SELECT count(*) FROM invalid_data WHERE contains(error_details, keyword))
    FROM (VALUES ('性别'), ('年龄'), ('电话'), ('血型'), ('信用分'), ('住房面积')) AS classes (keyword)
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY section ORDER BY amount DESC, label NULLS FIRST) AS place FROM counted
    UNION ALL
    SELECT 'stats', table_name, invalid_count, row_number() OVER (ORDER BY stat_date DESC, stat_hour DESC, table_name)
    FROM quality_stats
    UNION ALL
    SELECT 'recent', failure_summary, id, row_number() OVER (ORDER BY log_timestamp DESC, id DESC) FROM invalid_data
)
SELECT section, CAST(place AS INTEGER) AS line_no, label, amount
FROM numbered
WHERE place <= CASE section WHEN 'table' THEN 5 WHEN 'recent' THEN 5 WHEN 'stats' THEN 10 ELSE place END
