SELECT date_trunc('hour', event_time) AS hour_start,
    CASE WHEN raw.destination_bank = '0051' THEN 'incoming' WHEN raw.destination_bank IS NULL THEN 'unknown'
        ELSE 'outgoing' END AS direction,
    count(*) AS messages,
    count(*) FILTER (response_code = '000') AS approved,
    count(*) FILTER (response_code <> '000') AS declined,
    coalesce(sum(amount) FILTER (response_code = '000'), 0)::DECIMAL(38, 0) AS approved_amount
FROM {{given_transactions}}
WHERE source = 'EBRA' AND raw.message_type = '0210' AND event_time IS NOT NULL
GROUP BY ALL
