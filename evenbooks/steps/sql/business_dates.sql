SELECT unnest(generate_series(min(reconciliation_date), max(reconciliation_date), INTERVAL 1 DAY))::DATE
    AS reconciliation_date
FROM {{given_staging}}
