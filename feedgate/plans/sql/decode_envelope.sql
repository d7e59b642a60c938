-- with: changes
SELECT msg_id, msg_key AS record_key, database_name, table_name, opcode, data_type, record_timestamp, event_time,
       pos, key_fields,
       CAST(record_count AS INTEGER) AS record_count,
       CAST(len(json_keys(after_image)) AS INTEGER) AS after_fields,
       CAST(len(json_keys(before_image)) AS INTEGER) AS before_fields
FROM changes
WHERE malformed IS NULL
