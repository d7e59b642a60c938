-- with: changes, errors, verdicts
SELECT msg_id, 'mytopic-delete' AS out_topic, msg_key AS out_key, table_name, stage, success
FROM verdicts
WHERE opcode = 'D'
