WITH redeliveries AS (
    SELECT delivery_id, file_name,
        lag(delivery_id) OVER (PARTITION BY file_name ORDER BY received_at, delivery_id) AS previous_delivery_id
    FROM feed_files
    QUALIFY previous_delivery_id IS NOT NULL
)
SELECT redeliveries.delivery_id, line AS line_text, file_name, previous_delivery_id,
    count(*) FILTER (lines.delivery_id = previous_delivery_id) AS count_before,
    count(*) FILTER (lines.delivery_id = redeliveries.delivery_id) AS count_after
FROM redeliveries
JOIN {{nonblank_feed_lines}} AS lines ON lines.delivery_id IN (previous_delivery_id, redeliveries.delivery_id)
GROUP BY ALL
HAVING count_before <> count_after
