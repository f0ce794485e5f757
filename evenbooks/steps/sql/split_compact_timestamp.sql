SELECT source, raw.txn_timestamp, transaction_date, transaction_time
FROM {{given_transactions}}
WHERE source LIKE 'EBR%'
