-- with: changes, errors, verdicts
, orders AS (
    SELECT verdicts.msg_id, changed_at, field_value AS userid, coalesce(trimmed, '') <> '' AS has_buyer
    FROM verdicts
    LEFT JOIN after_values ON after_values.msg_id = verdicts.msg_id AND field_name = 'userid'
    WHERE table_name = 'orderinfo' AND success AND opcode IN ('I', 'U')
),
buyer_changes AS (
    SELECT orders.msg_id,
           last(person.msg_id ORDER BY person.changed_at, person.msg_id) FILTER (success) AS buyer_msg_id,
           last(opcode ORDER BY person.changed_at, person.msg_id) FILTER (success) AS buyer_opcode,
           last(stage ORDER BY person.changed_at, person.msg_id) AS last_stage
    FROM orders
    JOIN (SELECT * FROM verdicts JOIN after_values USING (msg_id)) AS person
      ON field_value = userid AND (person.changed_at, person.msg_id) < (orders.changed_at, orders.msg_id)
    WHERE has_buyer AND table_name = 'baseinfo' AND field_name = 'idcard' AND stage IN ('ok', 'rules')
    GROUP BY orders.msg_id
)
SELECT msg_id, userid,
       CASE WHEN NOT has_buyer THEN 'no_buyer'
            WHEN buyer_opcode = 'D' THEN 'deleted'
            WHEN buyer_msg_id IS NOT NULL OR userid IN (SELECT idcard FROM baseinfo) THEN 'present'
            ELSE 'unknown' END AS buyer_state,
       buyer_msg_id, coalesce(last_stage = 'rules', false) AS held_back
FROM orders LEFT JOIN buyer_changes USING (msg_id)
