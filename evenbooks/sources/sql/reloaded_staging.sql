-- The staging tables after every complete date has been loaded from its current deliveries.
SELECT * FROM {{given_staging}}
WHERE reconciliation_date NOT IN (SELECT reconciliation_date FROM {{feed_deliveries}} WHERE date_complete)
UNION ALL BY NAME
SELECT * FROM {{delivered_records}} WHERE is_current AND date_complete
