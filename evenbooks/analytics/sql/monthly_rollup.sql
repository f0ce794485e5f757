WITH outcomes AS (
    SELECT *, IF(outcome = 'break', side || '_break', 'matched') AS kind
    FROM {{given_rows}}
    WHERE outcome = 'break' OR (outcome = 'matched' AND side = 'primary')
)
SELECT coalesce(month, 'ALL') AS month,
    coalesce(reconciliation, 'ALL') AS reconciliation,
    coalesce(kind, 'ALL') AS kind,
    count(*) AS total, coalesce(sum(amount), 0)::DECIMAL(38, 0) AS amount,
    count(DISTINCT reconciliation_date) AS business_dates, count(DISTINCT nullif(origin_account, '')) AS accounts
FROM outcomes
GROUP BY ROLLUP (outcomes.month, outcomes.reconciliation, outcomes.kind)
HAVING total > 0
