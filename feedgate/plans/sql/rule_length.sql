-- with: changes, errors
SELECT msg_id, field_name, problem, rule_id, value_length, message FROM errors WHERE rule_type = 'length'
