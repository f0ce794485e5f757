WITH bad_hours AS (
    SELECT reconciliation, date_trunc('hour', event_time) AS hour,
        count(*) AS approved_rows,
        count(*) FILTER (outcome = 'break') AS breaks,
        sum(amount) FILTER (outcome = 'break') AS amount
    FROM {{given_rows}}
    WHERE side = 'primary' AND outcome <> 'reversed' AND event_time IS NOT NULL
    GROUP BY ALL
    HAVING breaks >= 3 AND 4 * breaks >= 3 * approved_rows
), starts AS (
    SELECT reconciliation, hour AS window_start FROM bad_hours
    QUALIFY lag(hour) OVER (PARTITION BY reconciliation ORDER BY hour) IS DISTINCT FROM hour - INTERVAL 1 HOUR
)
SELECT starts.reconciliation, window_start, max(hour) + INTERVAL 1 HOUR AS window_end,
    sum(approved_rows)::BIGINT AS approved_rows, sum(breaks)::BIGINT AS breaks,
    coalesce(sum(amount), 0)::DECIMAL(38, 0) AS break_amount
FROM bad_hours ASOF JOIN starts ON bad_hours.reconciliation = starts.reconciliation AND hour >= window_start
GROUP BY ALL
