SELECT raw.rrn, raw.txn_amt, raw.proc_code, raw.from_acc, raw.purge_date, raw.transdtime,
    reconciliation_date, reconciliation
FROM {{given_candidates}}
WHERE source = 'SCTEF' AND reconciliation IS NOT NULL
