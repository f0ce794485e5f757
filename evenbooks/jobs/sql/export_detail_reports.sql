WITH classified AS {{given_rows}}
SELECT concat('DETAIL_', replace(reconciliation, ' ', '_'), '_', reconciliation_date, '.csv') AS file_name, *
FROM {{reported_detail}}
