SELECT source, merchant_code, transaction_date, transaction_time, sequence_no, rut, amount, accounting_date,
    response_code, reconciliation_date
FROM {{delivered_records}}
WHERE is_current AND source LIKE 'RDAP%'
