WITH banks AS (
    SELECT month, other_bank, count(*) AS originals,
        count(*) FILTER (outcome = 'reversed') AS reversed,
        count(*) FILTER (outcome = 'break') AS breaks,
        breaks / nullif(originals - reversed, 0) AS break_rate,
        median(delay_seconds::DOUBLE) AS median_delay
    FROM {{given_rows}} LEFT JOIN {{matched_pairs}} USING (reconciliation, reconciliation_date, id, amount, rn)
    WHERE side = 'primary' AND other_bank IS NOT NULL
    GROUP BY month, other_bank
)
SELECT *, CASE WHEN break_rate IS NOT NULL THEN (
    SELECT 1 + count(*) FROM banks AS worse WHERE worse.month = banks.month AND worse.break_rate > banks.break_rate
)::INTEGER END AS break_rank
FROM banks
