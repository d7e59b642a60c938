rules_in_force AS (
    SELECT * REPLACE ([item FOR item IN allowed_values IF item IS NOT NULL] AS allowed_values)
    FROM validation_rules
    WHERE enabled
    QUALIFY rule_id = max(rule_id) OVER (PARTITION BY table_name, field_name)
),
ruled_values AS (
    SELECT msg_id,
           rules_in_force.*,
           field_value AS actual_value,
           trimmed,
           CAST(length(regexp_replace(field_value, '[\x{10000}-\x{10ffff}]', '..', 'g')) AS INTEGER) AS value_length,
           CASE WHEN regexp_full_match(trimmed, '[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|Infinity)')
                THEN CAST(trimmed AS DOUBLE) END AS amount,
           -- The amount and both bounds with two decimals, rounded from their shortest decimal form.
           [CASE WHEN NOT isfinite(x) THEN if(x < 0, '-', '') || 'Infinity'
                 WHEN abs(x) < 1e16
                 THEN if(x < 0, '-', '') || round(CAST(CAST(abs(x) AS VARCHAR) AS DECIMAL(38, 20)), 2)
                 ELSE if(x < 0, '-', '') || rpad(regexp_replace(CAST(x AS VARCHAR), 'e.*|[-.]', '', 'g'),
                                                 CAST(floor(log10(abs(x))) AS INTEGER) + 1, '0') || '.00' END
            FOR x IN [amount, min_value, max_value]] AS shown
    FROM changes
    JOIN rules_in_force USING (table_name)
    LEFT JOIN after_values USING (msg_id, field_name)
    WHERE after_image IS NOT NULL AND (trimmed <> '' OR rule_type = 'not_null')
),
errors AS (
    SELECT * EXCLUDE (test), test[2] AS problem, test[4] AS message
    FROM (SELECT *, unnest([
              ('not_null', 'missing', actual_value IS NULL, '不能为空'),
              ('not_null', 'blank', trimmed = '', '不能为空'),
              ('enum', 'not_allowed', len(allowed_values) > 0 AND NOT list_contains(allowed_values, trimmed),
               '值''' || trimmed || '''不在允许范围内，允许值：' || array_to_string(allowed_values, ',')),
              ('range', 'not_number', amount IS NULL, '值必须是数字类型：' || actual_value),
              ('range', 'below', amount < min_value AND NOT isnan(min_value),
               '值' || shown[1] || ' 小于最小值' || shown[2]),
              ('range', 'above', amount > max_value AND NOT isnan(amount),
               '值' || shown[1] || ' 大于最大值' || shown[3]),
              ('regex', 'no_match',
               CASE WHEN rule_type = 'regex' AND regex_pattern <> ''
                    THEN NOT regexp_full_match(trimmed, regex_pattern) END,
               '值''' || trimmed || '''不符合格式要求：' || coalesce(description, 'null')),
              ('length', 'short', value_length < min_length, '长度' || value_length || ' 小于最小长度' || min_length),
              ('length', 'long', value_length > max_length, '长度' || value_length || ' 大于最大长度' || max_length)
          ]) AS test
          FROM ruled_values)
    WHERE test[1] = rule_type AND test[3]
)
