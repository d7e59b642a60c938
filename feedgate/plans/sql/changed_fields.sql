-- with: changes
SELECT msg_id, field_name, table_name,
       min(field_value) FILTER (side = 'before') AS old_value,
       min(field_value) FILTER (side = 'after') AS new_value
FROM changes
JOIN cells USING (msg_id)
WHERE metadata_ok AND opcode = 'U' AND after_image IS NOT NULL AND before_image <> '{}'
GROUP BY msg_id, field_name, table_name
HAVING old_value IS DISTINCT FROM new_value
