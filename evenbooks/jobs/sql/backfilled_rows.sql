-- The classified rows of a clean run over October's current deliveries.
WITH staged AS (
    FROM {{delivered_records}} WHERE is_current AND reconciliation_date BETWEEN '2025-10-01' AND '2025-10-31'
)
FROM {{classified_staging}}
