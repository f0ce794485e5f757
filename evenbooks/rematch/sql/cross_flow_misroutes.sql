WITH one_sided AS (
    FROM {{given_breaks}}
    WHERE id <> '' AND amount IS NOT NULL
    QUALIFY count(DISTINCT side) OVER (PARTITION BY reconciliation, reconciliation_date, id, amount) = 1
), numbered AS (
    SELECT *,
        row_number() OVER (PARTITION BY reconciliation_date, id, amount, side ORDER BY reconciliation, rn) AS number
    FROM one_sided
)
SELECT reconciliation_date, id, amount, ours.reconciliation AS primary_flow, ours.rn AS primary_rn,
    theirs.reconciliation AS counterpart_flow, theirs.rn AS counterpart_rn
FROM numbered AS ours JOIN numbered AS theirs USING (reconciliation_date, id, amount, number)
WHERE ours.side = 'primary' AND theirs.side = 'counterpart'
