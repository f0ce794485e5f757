SELECT * EXCLUDE (file_name, line_no) FROM {{export_summary_reports}}
ORDER BY reconciliation, reconciliation_date, line_no
