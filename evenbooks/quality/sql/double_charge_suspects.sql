SELECT reconciliation, reconciliation_date, id, amount, rn, origin_account, destination_account, event_time,
    lag(id) OVER alike AS previous_id,
    date_diff('minute', lag(event_time) OVER alike, event_time) AS gap_minutes
FROM {{given_rows}}
WHERE side = 'primary' AND outcome <> 'reversed' AND id <> '' AND origin_account <> '' AND destination_account <> ''
    AND amount IS NOT NULL AND event_time IS NOT NULL
WINDOW alike AS (
    PARTITION BY reconciliation, origin_account, destination_account, amount
    ORDER BY event_time, id, reconciliation_date, rn
)
QUALIFY previous_id <> id AND gap_minutes <= 5
