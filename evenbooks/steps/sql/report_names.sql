SELECT DISTINCT reconciliation, reconciliation_date,
    concat('DETAIL_', replace(reconciliation, ' ', '_'), '_', reconciliation_date, '.csv') AS detail_report,
    concat('SUMMARY_', replace(reconciliation, ' ', '_'), '_', reconciliation_date, '.csv') AS summary_report
FROM {{given_rows}}
