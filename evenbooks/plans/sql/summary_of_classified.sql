-- The summary table for the relation "classified".
SELECT reconciliation, reconciliation_date, status, count(*) AS total, sum(amount)::DECIMAL(38, 0) AS amount
FROM {{staged_outcomes}}
GROUP BY ALL
