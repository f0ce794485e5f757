WITH moves AS {{control_total_proof}},
days AS (
    SELECT DISTINCT reconciliation, unnest(generate_series(
        (SELECT min(reconciliation_date) FROM moves), (SELECT max(reconciliation_date) FROM moves), INTERVAL 1 DAY
    ))::DATE AS reconciliation_date
    FROM moves
), daily AS (
    SELECT reconciliation, reconciliation_date,
        coalesce(sum(primary_break_amount - counterpart_break_amount) OVER (
            PARTITION BY reconciliation ORDER BY reconciliation_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ), 0) AS opening_balance,
        coalesce(primary_break_amount, 0) AS primary_amount,
        coalesce(counterpart_break_amount, 0) AS counterpart_amount
    FROM days LEFT JOIN moves USING (reconciliation, reconciliation_date)
)
SELECT *, opening_balance + primary_amount - counterpart_amount AS closing_balance FROM daily
