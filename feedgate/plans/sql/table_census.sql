-- with: changes
SELECT table_name,
       count(field_id) > 0 AS declared,
       CAST(count(field_id) AS INTEGER) AS field_count,
       count(opcode) AS record_count,
       count(*) FILTER (opcode = 'I') AS insert_count,
       count(*) FILTER (opcode = 'U') AS update_count,
       count(*) FILTER (opcode = 'D') AS delete_count,
       min(received_at) AS first_seen_at,
       max(received_at) AS last_seen_at
FROM (SELECT table_name, opcode, received_at FROM changes WHERE metadata_ok
      UNION ALL BY NAME
      SELECT table_name, field_id FROM table_fields)
GROUP BY table_name
