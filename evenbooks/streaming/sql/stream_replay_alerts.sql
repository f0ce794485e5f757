SELECT id, amount, raw.txn_timestamp, raw.message_type,
    count(*) AS copies, count(DISTINCT reconciliation_date) AS business_dates,
    min(reconciliation_date) AS first_date, max(reconciliation_date) AS last_date
FROM {{given_transactions}}
WHERE source = 'EBRA' AND id <> '' AND amount IS NOT NULL
    AND raw.txn_timestamp IS NOT NULL AND raw.message_type IS NOT NULL
GROUP BY ALL
HAVING copies >= 2
