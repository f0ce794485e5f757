WITH classified AS {{given_rows}}
SELECT concat('SUMMARY_', replace(reconciliation, ' ', '_'), '_', reconciliation_date, '.csv') AS file_name,
    (row_number() OVER (PARTITION BY reconciliation, reconciliation_date ORDER BY place))::INTEGER AS line_no,
    reconciliation, reconciliation_date, status, count(*) AS total, sum(amount)::DECIMAL(38, 0) AS amount
FROM {{staged_outcomes}}
GROUP BY reconciliation, reconciliation_date, status, place
