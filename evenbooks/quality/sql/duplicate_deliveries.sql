WITH contents AS (
    SELECT delivery_id, file_name, received_at, list(line ORDER BY line) AS content
    FROM {{nonblank_feed_lines}} JOIN feed_files USING (delivery_id)
    GROUP BY ALL
)
SELECT delivery_id, file_name,
    first_value(delivery_id) OVER copies AS first_delivery_id,
    first_value(file_name) OVER copies AS first_file_name,
    len(content) AS record_count,
    file_name = first_file_name AS same_name
FROM contents
WINDOW copies AS (PARTITION BY content ORDER BY received_at, delivery_id)
QUALIFY row_number() OVER copies > 1
