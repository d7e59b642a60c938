-- with: changes, errors, verdicts
SELECT msg_id, table_name, opcode, stage, success, error_fields, error_summary FROM verdicts
