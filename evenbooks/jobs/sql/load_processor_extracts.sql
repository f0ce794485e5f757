SELECT rrn, txn_amt, proc_code, from_acc, purge_date, transdtime, reconciliation_date
FROM {{delivered_records}}
WHERE is_current AND source = 'SCTEF'
