-- with: changes, errors
SELECT msg_id, field_name, problem, rule_id, actual_value, message FROM errors WHERE rule_type = 'range'
