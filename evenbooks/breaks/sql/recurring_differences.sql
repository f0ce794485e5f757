WITH lone AS (
    FROM {{given_breaks}}
    WHERE id <> '' AND amount IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY reconciliation, reconciliation_date, id) = 2
)
SELECT reconciliation, (theirs.amount::HUGEINT - ours.amount)::DECIMAL(38, 0) AS difference, count(*) AS cases,
    min(reconciliation_date) AS first_date, max(reconciliation_date) AS last_date,
    sum(theirs.amount::HUGEINT - ours.amount)::DECIMAL(38, 0) AS total_difference
FROM lone AS ours JOIN lone AS theirs USING (reconciliation, reconciliation_date, id)
WHERE ours.side = 'primary' AND theirs.side = 'counterpart' AND ours.amount <> theirs.amount
GROUP BY ALL
HAVING cases >= 3
