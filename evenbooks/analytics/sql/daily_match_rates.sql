WITH daily AS (
    SELECT reconciliation, reconciliation_date, count(*) AS approved, count(*) FILTER (outcome = 'break') AS breaks
    FROM {{given_rows}}
    WHERE side = 'primary' AND outcome <> 'reversed'
    GROUP BY ALL
)
SELECT today.reconciliation, today.reconciliation_date, today.approved AS approved_rows,
    today.approved - today.breaks AS "matched",
    "matched" / today.approved AS match_rate,
    sum(earlier.approved - earlier.breaks) / sum(earlier.approved) AS trailing_rate,
    (today.breaks >= 5 AND today.breaks * sum(earlier.approved) > 2 * sum(earlier.breaks) * today.approved) IS TRUE
        AS alert
FROM daily AS today
LEFT JOIN daily AS earlier ON earlier.reconciliation = today.reconciliation
    AND today.reconciliation_date - earlier.reconciliation_date BETWEEN 1 AND 28
GROUP BY today.reconciliation, today.reconciliation_date, today.approved, today.breaks
