SELECT source_dept_id,
       rule_description,
       count(*) AS dispute_count,
       count(*) FILTER (dispute_settlement_time IS NULL) AS open_count,
       count(*) FILTER (dispute_settlement_time IS NULL AND dispute_ticket_no IS NULL) AS unticketed_count,
       min(dw_insert_time) FILTER (dispute_settlement_time IS NULL) AS oldest_open_at,
       sum(epoch_us(dispute_settlement_time) - epoch_us(dw_insert_time)) / 1e6
           / count(dispute_settlement_time) / 3600 AS mean_hours_to_settle
FROM e_baseinfo
GROUP BY source_dept_id, rule_description
