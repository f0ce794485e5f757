-- The relation "classified" with the summary's statuses that each row counts under, and their report order.
WITH labelled AS (
    SELECT *,
        IF(reconciliation = 'INTERNAL PAYMENTS', 'SCTEF', 'EBRA') AS ours,
        CASE reconciliation WHEN 'INCOMING PAYMENTS' THEN 'RDAP 1172' WHEN 'INTERNAL PAYMENTS' THEN 'RDAP 1178'
            ELSE 'SCTEF' END AS theirs
    FROM classified
)
SELECT *, source AS status, CASE side WHEN 'primary' THEN 1 WHEN 'reversal' THEN 2 ELSE 4 END AS place FROM labelled
UNION ALL SELECT *, 'APPROVED EBRA TOTAL', 3 FROM labelled WHERE source = 'EBRA' AND outcome <> 'reversed'
UNION ALL SELECT *, theirs || ' MATCHED ' || ours, 5 FROM labelled WHERE side = 'primary' AND outcome = 'matched'
UNION ALL SELECT *, theirs || ' NOT MATCHED ' || ours, 6 FROM labelled WHERE side = 'counterpart' AND outcome = 'break'
UNION ALL SELECT *, ours || ' NOT MATCHED ' || theirs, 7 FROM labelled WHERE side = 'primary' AND outcome = 'break'
