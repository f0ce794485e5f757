WITH flow_rows AS {{given_rows}},
orphans AS (
    SELECT reconciliation, reconciliation_date, id, amount, rn, (
        SELECT max(o.reconciliation_date) FROM flow_rows AS o
        WHERE o.side = 'primary' AND o.reconciliation = r.reconciliation AND o.id = r.id AND o.id <> ''
            AND o.amount = r.amount AND o.reconciliation_date <= r.reconciliation_date
    ) AS original_date
    FROM flow_rows AS r
    WHERE outcome = 'orphan'
)
SELECT *, (reconciliation_date - original_date)::INTEGER AS days_late,
    CASE WHEN days_late = 0 THEN 'surplus' WHEN days_late > 0 THEN 'late' ELSE 'no_original' END AS kind
FROM orphans
