SELECT reconciliation, reconciliation_date, id, amount,
    count(*) FILTER (side = 'primary') AS originals,
    count(*) FILTER (side = 'reversal') AS reversals,
    count(*) FILTER (side = 'counterpart') AS postings,
    count(*) FILTER (side = 'primary' AND outcome = 'break') AS open_primaries,
    count(*) FILTER (side = 'counterpart' AND outcome = 'break') AS open_postings
FROM {{given_rows}}
WHERE reconciliation <> 'OUTGOING EFT' AND id IS NOT NULL AND amount IS NOT NULL
GROUP BY ALL
HAVING open_primaries + open_postings > 0
