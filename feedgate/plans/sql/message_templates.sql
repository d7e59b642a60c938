-- with: changes, errors
SELECT msg_id, field_name, rule_id,
       message_template IS NOT NULL AS templated,
       coalesce(replace(message_template, '{value}', coalesce(trimmed, '')), message) AS message
FROM errors
QUALIFY row_number() OVER (PARTITION BY msg_id, rule_id ORDER BY problem IN ('above', 'long')) = 1
