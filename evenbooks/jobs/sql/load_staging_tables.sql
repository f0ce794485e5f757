WITH staged AS {{reloaded_staging}}
SELECT table_name, reconciliation_date,
    count(*) AS row_count,
    count(DISTINCT trace) AS distinct_ids,
    sum(CASE source[1:3] WHEN 'EBR' THEN 14 WHEN 'RDA' THEN 8 ELSE 6 END - list_count([
        raw.trace_id, raw.amount, raw.txn_timestamp, raw.response_code, raw.origin_account, raw.destination_account,
        raw.reference, raw.origin_bank, raw.destination_bank, raw.origin_rut, raw.destination_rut, raw.origin_name,
        raw.message_type, raw.reference_2, raw.rrn, raw.txn_amt, raw.proc_code, raw.from_acc, raw.purge_date,
        raw.transdtime, raw.merchant_code, raw.transaction_date, raw.transaction_time, raw.sequence_no, raw.rut,
        raw.accounting_date
    ]))::BIGINT AS null_fields,
    coalesce(sum(amount), 0)::DECIMAL(38, 0) AS amount
FROM {{staged_transactions}}
GROUP BY table_name, reconciliation_date
