-- with: changes, errors
SELECT msg_id, field_name, rule_id, actual_value, message FROM errors WHERE rule_type = 'enum'
