WITH declines AS (
    SELECT reconciliation, reconciliation_date, id, amount, count(*) AS attempts, min(response_code) AS decline_code
    FROM {{given_candidates}}
    WHERE source = 'EBRA' AND response_code <> '000' AND NOT is_test
    GROUP BY ALL
)
SELECT reconciliation, reconciliation_date, id, amount, rn, attempts, decline_code, response_code AS posting_code
FROM {{given_breaks}} JOIN declines USING (reconciliation, reconciliation_date, id, amount)
WHERE side = 'counterpart' AND id <> ''
