WITH deliveries AS {{feed_deliveries}},
expected AS (
    SELECT day::DATE AS reconciliation_date,
        unnest(['EBRA_C1', 'EBRA_C2', 'EBRV_C1', 'EBRV_C2', 'SCTEF', 'RDAP1172', 'RDAP1178']) AS feed
    FROM (
        SELECT unnest(generate_series(min(reconciliation_date), max(reconciliation_date), INTERVAL 1 DAY)) AS day
        FROM deliveries
    )
), found AS (
    SELECT reconciliation_date, feed,
        count(DISTINCT delivery_id) AS deliveries,
        max(received_at) AS received_at,
        count(line_id) FILTER (is_current) AS record_count
    FROM deliveries LEFT JOIN {{nonblank_feed_lines}} USING (delivery_id)
    GROUP BY ALL
)
SELECT reconciliation_date, feed, coalesce(deliveries, 0) AS deliveries, received_at, record_count,
    CASE WHEN record_count > 0 THEN 'present' WHEN record_count = 0 THEN 'empty' ELSE 'missing' END AS file_state,
    count(record_count) OVER (PARTITION BY reconciliation_date) = 7 AS date_complete
FROM expected LEFT JOIN found USING (reconciliation_date, feed)
