-- The relation "records" with occurrence numbers and outcomes, found by ranked joins.
WITH numbered AS MATERIALIZED (
    SELECT *, row_number() OVER (
        PARTITION BY reconciliation, reconciliation_date, side, id, amount
        ORDER BY transaction_date NULLS FIRST, transaction_time NULLS FIRST,
            origin_account NULLS FIRST, destination_account NULLS FIRST,
            origin_rut NULLS FIRST, destination_rut NULLS FIRST,
            other_bank NULLS FIRST, response_code NULLS FIRST
    ) AS rn
    FROM records
),
originals AS (FROM numbered WHERE side = 'primary'),
reversals AS (FROM numbered WHERE side = 'reversal'),
postings AS (FROM numbered WHERE side = 'counterpart'),
survivors AS (FROM originals ANTI JOIN reversals USING (reconciliation, reconciliation_date, id, amount, rn))
SELECT *, 'reversed' AS outcome
FROM originals SEMI JOIN reversals USING (reconciliation, reconciliation_date, id, amount, rn)
UNION ALL SELECT *, 'applied'
FROM reversals SEMI JOIN originals USING (reconciliation, reconciliation_date, id, amount, rn)
UNION ALL SELECT *, 'orphan'
FROM reversals ANTI JOIN originals USING (reconciliation, reconciliation_date, id, amount, rn)
UNION ALL SELECT *, 'matched'
FROM survivors SEMI JOIN postings USING (reconciliation, reconciliation_date, id, amount, rn)
UNION ALL SELECT *, 'break'
FROM survivors ANTI JOIN postings USING (reconciliation, reconciliation_date, id, amount, rn)
UNION ALL SELECT *, 'matched'
FROM postings SEMI JOIN survivors USING (reconciliation, reconciliation_date, id, amount, rn)
UNION ALL SELECT *, 'break'
FROM postings ANTI JOIN survivors USING (reconciliation, reconciliation_date, id, amount, rn)
