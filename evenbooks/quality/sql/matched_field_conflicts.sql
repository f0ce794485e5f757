WITH fields AS (
    SELECT reconciliation, reconciliation_date, id, amount, rn, side,
        unnest(['origin_account', 'origin_rut', 'event_date', 'response_code']) AS field_name,
        unnest([
            origin_account, origin_rut, event_time::DATE::VARCHAR,
            IF(source = 'SCTEF' AND side = 'primary', '000', response_code)
        ]) AS value
    FROM {{given_rows}}
    WHERE outcome = 'matched'
), filled AS (
    SELECT *, IF(field_name = 'origin_rut', replace(value, 'k', 'K'), value) AS compared FROM fields WHERE value <> ''
)
SELECT reconciliation, reconciliation_date, id, amount, rn, field_name,
    ours.value AS primary_value, theirs.value AS counterpart_value
FROM filled AS ours JOIN filled AS theirs USING (reconciliation, reconciliation_date, id, amount, rn, field_name)
WHERE ours.side = 'primary' AND theirs.side = 'counterpart' AND ours.compared <> theirs.compared
