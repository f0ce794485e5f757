WITH lags AS (
    SELECT table_name, strftime(reconciliation_date, '%Y-%m') AS month,
        (reconciliation_date - event_time::DATE)::INTEGER AS lag_days,
        count(*) AS total, coalesce(sum(amount), 0)::DECIMAL(38, 0) AS amount
    FROM {{given_transactions}}
    GROUP BY ALL
)
SELECT *, (
    SELECT sum(IF(others.lag_days <= lags.lag_days, others.total, NULL)) / sum(others.total)
    FROM lags AS others
    WHERE others.table_name = lags.table_name AND others.month = lags.month AND others.lag_days IS NOT NULL
) AS cumulative_share
FROM lags
