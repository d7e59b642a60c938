first_settings AS (
    SELECT * FROM table_settings QUALIFY setting_id = min(setting_id) OVER (PARTITION BY table_name)
),
reasons AS (
    SELECT msg_id,
           string_agg(field_name, ',' ORDER BY rule_id) AS failed_fields,
           string_agg('[' || field_name || '] ' || message, '; '
                      ORDER BY rule_id, problem IN ('above', 'long')) AS summary
    FROM errors
    GROUP BY msg_id
),
verdicts AS (
    SELECT changes.*,
           CASE WHEN malformed IS NOT NULL THEN malformed
                WHEN NOT metadata_ok THEN 'auth'
                WHEN after_image IS NULL THEN 'structure'
                WHEN skip_validation OR summary IS NULL THEN 'ok'
                ELSE 'rules' END AS stage,
           stage = 'ok' AS success,
           CASE stage WHEN 'ok' THEN NULL
                      WHEN 'rules' THEN failed_fields
                      WHEN 'parse' THEN 'structure'
                      ELSE stage END AS error_fields,
           CASE stage WHEN 'rules' THEN summary
                      WHEN 'parse' THEN 'JSON 解析失败'
                      WHEN 'auth' THEN '数据源认证未通过'
                      WHEN 'structure' THEN '缺少 allfields 或 after_data' END AS error_summary
    FROM changes
    LEFT JOIN first_settings USING (table_name)
    LEFT JOIN reasons USING (msg_id)
),
failures AS (
    SELECT DISTINCT msg_id, table_name, field_name, coalesce(trimmed, '') AS bad_value, database_name, received_at
    FROM verdicts
    JOIN errors USING (msg_id, table_name)
    WHERE stage = 'rules'
)
