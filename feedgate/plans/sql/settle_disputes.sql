-- with: changes, errors, verdicts
SELECT id, idcard,
       CASE WHEN dispute.dispute_settlement_time IS NOT NULL THEN 'settled_before'
            WHEN msg_id IS NULL THEN 'open'
            ELSE 'settled_now' END AS state,
       coalesce(dispute.dispute_settlement_time, received_at) AS dispute_settlement_time,
       CASE WHEN dispute.dispute_settlement_time IS NULL THEN msg_id END AS settled_by
FROM e_baseinfo AS dispute
LEFT JOIN (SELECT msg_id, received_at, field_value
           FROM verdicts
           JOIN after_values USING (msg_id)
           WHERE success AND table_name = 'baseinfo' AND field_name = 'idcard' AND trimmed <> '')
  ON field_value = idcard AND received_at > dw_insert_time
QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at, msg_id) = 1
