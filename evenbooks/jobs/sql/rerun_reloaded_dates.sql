WITH reloaded AS (SELECT reconciliation_date FROM {{feed_deliveries}} WHERE date_complete),
rerun AS (
    WITH staged AS {{reloaded_staging}}, classified AS {{classified_staging}}
    FROM {{summary_of_classified}}
)
SELECT * FROM {{recon_summary}} ANTI JOIN reloaded USING (reconciliation_date)
UNION ALL
SELECT * FROM rerun SEMI JOIN reloaded USING (reconciliation_date)
