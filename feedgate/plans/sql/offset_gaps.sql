SELECT topic,
       partition_no,
       lag(offset_no) OVER landed + 1 AS first_missing,
       offset_no - 1 AS last_missing,
       offset_no - lag(offset_no) OVER landed - 1 AS missing_count,
       lag(received_at) OVER landed AS before_received_at,
       received_at AS after_received_at
FROM cdc_messages
WINDOW landed AS (PARTITION BY topic, partition_no ORDER BY offset_no, msg_id)
QUALIFY missing_count > 0
