WITH messages AS (
    SELECT DISTINCT source, id, amount, event_time
    FROM {{given_transactions}}
    WHERE raw.message_type = IF(source = 'EBRA', '0210', '0430') AND response_code = '000' AND id <> ''
)
SELECT id, amount, original.event_time AS original_time, reversal.event_time AS reversal_time,
    date_diff('minute', original.event_time, reversal.event_time) AS minutes_apart
FROM messages AS original JOIN messages AS reversal USING (id, amount)
WHERE original.source = 'EBRA' AND reversal.source = 'EBRV' AND minutes_apart BETWEEN 0 AND 72 * 60
