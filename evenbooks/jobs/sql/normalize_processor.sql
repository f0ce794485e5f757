WITH staged AS {{given_staging}}
SELECT reconciliation, reconciliation_date, id, short_id, amount, origin_account,
    transaction_date, transaction_time, event_time
FROM {{unscreened_routes}}
WHERE source = 'SCTEF'
