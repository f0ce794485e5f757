WITH staged AS (
    SELECT * FROM {{given_staging}} WHERE reconciliation_date <> '2025-10-31'
    UNION ALL BY NAME
    SELECT * FROM {{delivered_records}} WHERE is_current AND reconciliation_date = '2025-10-31'
),
classified AS {{classified_staging}}
FROM {{summary_of_classified}} WHERE reconciliation_date = '2025-10-31'
