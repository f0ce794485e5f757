WITH payments AS (
    SELECT *, count(DISTINCT trace) OVER (PARTITION BY reconciliation, reconciliation_date, id, amount) AS sharing
    FROM {{given_rows}}
    WHERE side = 'primary' AND reconciliation LIKE '%PAYMENTS' AND id <> ''
)
SELECT reconciliation, reconciliation_date, id,
    count(DISTINCT trace) AS traces, min(trace) AS first_trace, max(trace) AS last_trace,
    count(*) AS total, count(amount) FILTER (sharing > 1) AS ambiguous_rows
FROM payments
GROUP BY ALL
HAVING traces >= 2
