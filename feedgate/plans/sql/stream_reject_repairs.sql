-- with: changes, errors, verdicts
SELECT reject.msg_id, reject.table_name, reject.row_key,
       repair.msg_id AS repair_msg_id,
       (epoch_us(repair.received_at) - epoch_us(reject.received_at)) // 1000 AS wait_ms
FROM verdicts AS reject
LEFT JOIN (SELECT * FROM verdicts WHERE success) AS repair
  ON repair.table_name = reject.table_name AND repair.row_key = reject.row_key
 AND repair.received_at > reject.received_at AND repair.received_at <= reject.received_at + INTERVAL 24 HOURS
WHERE reject.stage = 'rules' AND reject.row_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY reject.msg_id ORDER BY repair.received_at, repair.msg_id) = 1
