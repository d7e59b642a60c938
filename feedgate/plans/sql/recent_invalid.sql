SELECT id,
       CAST(row_number() OVER (ORDER BY log_timestamp DESC, id DESC) AS INTEGER) AS line_no,
       record_key, table_name, opcode, personid, name, failure_summary, log_timestamp
FROM invalid_data
QUALIFY line_no <= 10
