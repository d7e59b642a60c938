-- with: changes, errors
SELECT msg_id, field_name, rule_id, problem, message FROM errors WHERE rule_type = 'not_null'
