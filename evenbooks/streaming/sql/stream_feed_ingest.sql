WITH staged AS {{delivered_records}},
contents AS (
    SELECT raw.delivery_id, count(*) AS row_count, sum(amount) AS amount, count(raw.fault) AS faults
    FROM {{staged_transactions}}
    GROUP BY ALL
), verdicts AS (
    SELECT *, bad_header OR coalesce(faults, 0) > 0 AS is_rejected,
        count(*) FILTER (is_rejected) OVER (PARTITION BY file_name) AS rejected
    FROM {{feed_deliveries}} LEFT JOIN contents USING (delivery_id)
)
SELECT file_name, delivery_id, coalesce(row_count, 0) AS row_count, coalesce(amount, 0)::DECIMAL(38, 0) AS amount,
    rejected
FROM verdicts
WHERE NOT is_rejected
QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY received_at DESC, delivery_id DESC) = 1
