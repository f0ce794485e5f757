SELECT feed, reconciliation_date, line
FROM {{nonblank_feed_lines}} JOIN {{feed_deliveries}} USING (delivery_id)
WHERE is_current AND date_complete
