SELECT * FROM {{detail_report_records}}
