SELECT
    coalesce(nullif(replace(IF(reconciliation = 'OUTGOING EFT', origin_rut, destination_rut), 'k', 'K'), ''), 'UNKNOWN')
        AS customer_rut,
    count(*) AS approved_rows,
    count(*) FILTER (outcome = 'break') AS breaks,
    coalesce(sum(amount) FILTER (outcome = 'break' AND reconciliation LIKE 'INCOMING%'), 0)::DECIMAL(38, 0)
        AS uncredited_amount,
    coalesce(sum(amount) FILTER (outcome = 'break' AND reconciliation = 'OUTGOING EFT'), 0)::DECIMAL(38, 0)
        AS undebited_amount,
    count(DISTINCT reconciliation_date) FILTER (outcome = 'break') AS break_dates,
    max(reconciliation_date) FILTER (outcome = 'break') AS last_break_date
FROM {{given_rows}}
WHERE source = 'EBRA' AND outcome <> 'reversed'
GROUP BY ALL
HAVING breaks > 0
