SELECT * FROM ebra_raw QUALIFY reconciliation_date = max(reconciliation_date) OVER ()
