WITH laid_out AS (
    SELECT reconciliation, reconciliation_date, id, amount, rn, month,
        sum(amount) OVER (stratum ORDER BY reconciliation_date, id, amount, rn) AS running,
        sum(amount) OVER stratum AS total
    FROM {{given_rows}}
    WHERE side = 'primary' AND outcome = 'matched' AND amount > 0
    WINDOW stratum AS (PARTITION BY reconciliation, month)
)
SELECT * EXCLUDE (running, total), running::DECIMAL(38, 0) AS running_amount,
    len([k FOR k IN range(1, 61) IF k * total > 60 * (running - amount) AND k * total <= 60 * running])::INTEGER AS hits
FROM laid_out
WHERE hits > 0
