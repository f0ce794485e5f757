-- The detail table for the relation "classified".
SELECT id, amount, shown.origin_account, shown.destination_account,
    CASE
        WHEN shown.source = 'EBRA' THEN shown.origin_rut
        WHEN status = 'RDAP 1178 MATCHED SCTEF' THEN posting.origin_rut
    END AS origin_rut,
    shown.destination_rut, shown.transaction_date, shown.transaction_time, reconciliation_date, status, reconciliation
FROM {{staged_outcomes}} AS shown
LEFT JOIN (FROM classified WHERE side = 'counterpart') AS posting
    USING (reconciliation, reconciliation_date, id, amount, rn)
WHERE place >= 5
