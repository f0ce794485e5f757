SELECT reconciliation, reconciliation_date, side, id, amount,
    count(*) AS copies,
    count(DISTINCT [origin_account, destination_account, origin_rut, destination_rut, event_time::VARCHAR]) AS variants,
    count(*) FILTER (outcome = 'break') AS breaks,
    min(event_time) AS first_time,
    max(event_time) AS last_time,
    (amount::HUGEINT * (count(*) - 1))::DECIMAL(38, 0) AS repeated_amount
FROM {{given_rows}}
WHERE id IS NOT NULL AND amount IS NOT NULL
GROUP BY reconciliation, reconciliation_date, side, id, amount
HAVING copies >= 2
