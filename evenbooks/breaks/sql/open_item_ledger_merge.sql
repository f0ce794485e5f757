SELECT reconciliation, id, amount,
    count(*) FILTER (side = 'primary') AS primary_breaks,
    count(*) FILTER (side = 'counterpart') AS counterpart_breaks,
    min(reconciliation_date) AS first_date,
    max(reconciliation_date) AS last_date,
    sum(amount::HUGEINT * IF(side = 'primary', 1, -1))::DECIMAL(38, 0) AS open_amount,
    CASE sign(primary_breaks - counterpart_breaks)
        WHEN 0 THEN 'cleared' WHEN 1 THEN 'awaiting_counterpart' ELSE 'awaiting_primary'
    END AS item_state
FROM {{given_breaks}}
WHERE id IS NOT NULL AND amount IS NOT NULL
GROUP BY reconciliation, id, amount
