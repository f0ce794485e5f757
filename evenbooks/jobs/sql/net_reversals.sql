WITH flow_rows AS {{given_rows}}
SELECT reconciliation, reconciliation_date, id, amount, rn, original.origin_account, original.event_time,
    reversal.side IS NOT NULL AS cancelled,
    reversal.event_time AS reversal_time,
    date_diff('minute', original.event_time, reversal.event_time) AS minutes_to_reversal
FROM (FROM flow_rows WHERE source = 'EBRA') AS original
LEFT JOIN (FROM flow_rows WHERE source = 'EBRV') AS reversal USING (reconciliation, reconciliation_date, id, amount, rn)
