SELECT source, reconciliation_date, id, amount, origin_rut, transaction_date, transaction_time, event_time
FROM {{given_transactions}}
WHERE source LIKE 'RDAP%'
