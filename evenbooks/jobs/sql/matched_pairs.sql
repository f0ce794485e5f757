WITH paired AS (FROM {{given_rows}} WHERE outcome = 'matched')
SELECT reconciliation, reconciliation_date, id, amount, rn,
    ours.origin_account AS primary_account, theirs.origin_account AS counterpart_account,
    ours.origin_rut AS primary_rut, theirs.origin_rut AS counterpart_rut,
    ours.event_time AS primary_time, theirs.event_time AS counterpart_time,
    date_diff('second', ours.event_time, theirs.event_time) AS delay_seconds
FROM paired AS ours JOIN paired AS theirs USING (reconciliation, reconciliation_date, id, amount, rn)
WHERE ours.side = 'primary' AND theirs.side = 'counterpart'
