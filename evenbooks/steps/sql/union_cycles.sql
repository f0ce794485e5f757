SELECT source, reconciliation_date,
    count(*) FILTER (feed LIKE '%C1') AS c1_rows, count(*) FILTER (feed LIKE '%C2') AS c2_rows, count(*) AS row_count
FROM {{nonblank_feed_lines}} JOIN {{feed_deliveries}} USING (delivery_id)
WHERE is_current AND source LIKE 'EBR%'
GROUP BY ALL
