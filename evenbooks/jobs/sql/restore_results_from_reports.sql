SELECT reconciliation, TRY_CAST(reconciliation_date AS DATE) AS reconciliation_date, status,
    count(*) AS total,
    sum(TRY_CAST(regexp_extract(amount, '^[\s\v]*([+-]?\d+)[\s\v]*$', 1) AS BIGINT))::DECIMAL(38, 0) AS amount
FROM {{detail_report_records}}
WHERE status IS NOT NULL
    AND TRY_CAST(reconciliation_date AS DATE)::VARCHAR = reconciliation_date
    AND file_name = 'DETAIL_' || regexp_replace(upper(trim(reconciliation)), '[ /-]', '_', 'g')
        || '_' || reconciliation_date || '.csv'
GROUP BY ALL
