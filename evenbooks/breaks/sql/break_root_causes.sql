WITH grouped AS (
    SELECT *,
        bool_or(side = 'primary') OVER same_key AND bool_or(side = 'reversal') OVER same_key AS with_reversal,
        bool_or(outcome = 'matched') OVER same_key AS with_match
    FROM {{given_rows}}
    WINDOW same_key AS (PARTITION BY reconciliation, reconciliation_date, id, amount)
), breaks AS (FROM grouped WHERE outcome = 'break')
SELECT reconciliation, reconciliation_date, side, id, amount, rn,
    CASE
        WHEN id IS NULL OR amount IS NULL THEN 'missing_key'
        WHEN id = '' THEN 'placeholder_id'
        WHEN with_reversal THEN 'reversal'
        WHEN with_match THEN 'surplus_repeat'
        WHEN EXISTS (
            FROM breaks AS o WHERE o.side <> b.side AND o.id = b.id AND o.reconciliation = b.reconciliation
                AND o.amount = b.amount AND abs(o.reconciliation_date - b.reconciliation_date) BETWEEN 1 AND 7
        ) THEN 'other_date'
        WHEN EXISTS (
            FROM breaks AS o WHERE o.side <> b.side AND o.id = b.id AND o.reconciliation = b.reconciliation
                AND o.amount IS DISTINCT FROM b.amount AND o.reconciliation_date = b.reconciliation_date
        ) THEN 'other_amount'
        WHEN EXISTS (
            FROM breaks AS o WHERE o.side <> b.side AND o.id = b.id AND o.reconciliation <> b.reconciliation
                AND o.amount = b.amount AND o.reconciliation_date = b.reconciliation_date
        ) THEN 'other_flow'
        ELSE 'unexplained'
    END AS cause
FROM breaks AS b
