WITH staged AS (FROM {{delivered_records}} WHERE is_first AND fault IS NULL),
in_scope AS (SELECT *, amount IS NULL AND amount_text IS NOT NULL AS malformed FROM {{flow_records}}),
records AS (FROM in_scope WHERE NOT malformed),
classified AS {{classified_records}}
SELECT * FROM {{summary_of_classified}}
UNION ALL
SELECT reconciliation, reconciliation_date, 'QUARANTINED', count(*), NULL FROM in_scope WHERE malformed GROUP BY ALL
