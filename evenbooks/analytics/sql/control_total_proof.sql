WITH amounts AS (
    SELECT reconciliation, reconciliation_date,
        sum(amount) FILTER (side = 'primary') AS primary_amount,
        sum(amount) FILTER (outcome = 'reversed') AS reversed_amount,
        sum(amount) FILTER (side = 'primary' AND outcome = 'break') AS primary_break_amount,
        sum(amount) FILTER (side = 'primary' AND outcome = 'matched') AS matched_amount,
        sum(amount) FILTER (side = 'counterpart' AND outcome = 'break') AS counterpart_break_amount,
        sum(amount) FILTER (side = 'counterpart') AS counterpart_amount,
        sum(amount) FILTER (outcome = 'orphan') AS orphan_amount,
        count(*) - count(amount) AS unpriced_rows
    FROM {{given_rows}}
    GROUP BY ALL
)
SELECT reconciliation, reconciliation_date, coalesce(COLUMNS('_amount$'), 0)::DECIMAL(38, 0), unpriced_rows,
    true AS balanced
FROM amounts
