-- with: changes, errors, verdicts
SELECT * EXCLUDE (opcode)
FROM (SELECT msg_id, table_name, row_key, opcode,
             count(nullif(opcode, 'D')) OVER history AS version_no,
             changed_at AS valid_from,
             lead(changed_at) OVER history AS valid_to,
             lead(opcode) OVER history AS ended_by
      FROM verdicts
      WHERE success AND row_key IS NOT NULL AND msg_id IN (SELECT min(msg_id) FROM cdc_messages GROUP BY msg_value)
      WINDOW history AS (PARTITION BY table_name, row_key ORDER BY changed_at, msg_id))
WHERE opcode <> 'D'
