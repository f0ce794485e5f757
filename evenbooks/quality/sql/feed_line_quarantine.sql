WITH staged AS {{delivered_records}},
places AS (SELECT *, row_number() OVER (PARTITION BY delivery_id ORDER BY line_id) AS place FROM feed_lines)
SELECT line_id, delivery_id, raw.file_name, place + IF(source = 'SCTEF', 1, 0) AS line_no,
    CASE
        WHEN raw.fault IS NOT NULL THEN raw.fault
        WHEN source <> 'SCTEF' AND length(raw.line) < IF(source LIKE 'EBR%', 158, 72) THEN 'short_line'
        WHEN source <> 'SCTEF' AND length(raw.line) > IF(source LIKE 'EBR%', 158, 72) THEN 'long_line'
        WHEN trace IS NULL THEN 'missing_id'
        WHEN amount_text IS NULL THEN 'missing_amount'
        WHEN amount IS NULL THEN 'malformed_amount'
    END AS reason,
    line_text
FROM {{staged_transactions}} JOIN places ON raw.line_id = places.line_id
WHERE reason IS NOT NULL
