SELECT reconciliation, reconciliation_date, id,
    count(*) FILTER (side = 'primary') AS primary_rows,
    count(*) FILTER (side = 'counterpart') AS counterpart_rows,
    (sum(amount) FILTER (side = 'primary'))::DECIMAL(38, 0) AS total_amount
FROM {{given_breaks}}
WHERE id <> '' AND amount IS NOT NULL
GROUP BY ALL
HAVING count(*) >= 3 AND sum(amount) FILTER (side = 'primary') = sum(amount) FILTER (side = 'counterpart')
