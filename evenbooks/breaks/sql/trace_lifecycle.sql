SELECT reconciliation, id, min(reconciliation_date) AS first_date, max(reconciliation_date) AS last_date,
    count(*) FILTER (side = 'primary') AS originals,
    count(*) FILTER (side = 'reversal') AS reversals,
    count(*) FILTER (side = 'counterpart') AS postings,
    count(*) FILTER (outcome = 'break') AS breaks,
    count(DISTINCT reconciliation_date) FILTER (side = 'primary') AS original_dates,
    coalesce(sum(amount::HUGEINT * IF(side = 'primary', 1, -1)), 0)::DECIMAL(38, 0) AS net_difference
FROM {{given_rows}}
WHERE id <> ''
GROUP BY ALL
