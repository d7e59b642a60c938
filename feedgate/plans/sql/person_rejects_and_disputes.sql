WITH rejects AS (
    SELECT idcard, count(*) AS reject_count, max(log_timestamp) AS last_rejected_at FROM invalid_data GROUP BY idcard
),
disputes AS (
    SELECT idcard, count(*) AS dispute_count, count(*) - count(dispute_settlement_time) AS open_count
    FROM e_baseinfo
    GROUP BY idcard
)
SELECT idcard,
       coalesce(reject_count, 0) AS reject_count,
       last_rejected_at,
       coalesce(dispute_count, 0) AS dispute_count,
       coalesce(open_count, 0) AS open_count
FROM rejects FULL JOIN disputes USING (idcard)
WHERE idcard IS NOT NULL
