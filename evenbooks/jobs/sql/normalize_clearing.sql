SELECT source, reconciliation_date, id, short_id, amount, bin, origin_account, destination_account,
    origin_rut, destination_rut, transaction_date, transaction_time, event_time
FROM {{given_transactions}}
WHERE source IN ('EBRA', 'EBRV')
