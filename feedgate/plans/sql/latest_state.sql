-- with: changes
SELECT table_name, row_key, field_name, field_value, msg_id, changed_at
FROM (SELECT *
      FROM changes
      WHERE metadata_ok AND row_key IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY table_name, row_key ORDER BY changed_at DESC, msg_id DESC) = 1)
JOIN after_values USING (msg_id)
WHERE opcode <> 'D' AND field_value IS NOT NULL
