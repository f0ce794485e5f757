SELECT source, trace_id, amount, txn_timestamp, response_code, origin_account, destination_account, reference,
    origin_bank, destination_bank, origin_rut, destination_rut, origin_name, message_type, reference_2,
    reconciliation_date
FROM {{delivered_records}}
WHERE is_current AND source IN ('EBRA', 'EBRV')
