-- with: changes
SELECT msg_id, field_name, table_name, field_value
FROM changes
JOIN after_values USING (msg_id)
WHERE field_value IS NOT NULL
