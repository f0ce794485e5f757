-- How many rows each side has under every non-null match key.
SELECT reconciliation, reconciliation_date, id, amount,
    count(*) FILTER (side = 'primary') AS originals,
    count(*) FILTER (side = 'reversal') AS reversals,
    count(*) FILTER (side = 'counterpart') AS postings
FROM {{given_rows}}
WHERE id IS NOT NULL AND amount IS NOT NULL
GROUP BY ALL
