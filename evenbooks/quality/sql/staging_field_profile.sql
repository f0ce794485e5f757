WITH cells AS (
    SELECT 'ebra_raw' AS table_name, *
    FROM ebra_raw UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE reconciliation_date)))
    UNION ALL SELECT 'ebrv_raw', *
    FROM ebrv_raw UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE reconciliation_date)))
    UNION ALL SELECT 'sctef_raw', *
    FROM sctef_raw UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE reconciliation_date)))
    UNION ALL SELECT 'rdap_1172_raw', *
    FROM rdap_1172_raw UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE reconciliation_date)))
    UNION ALL SELECT 'rdap_1178_raw', *
    FROM rdap_1178_raw UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE reconciliation_date)))
), counted AS (
    SELECT *, strftime(reconciliation_date, '%Y-%m') AS month,
        count(value) OVER (PARTITION BY table_name, column_name, month, value) AS uses
    FROM cells
)
SELECT table_name, column_name, month,
    count(*) AS row_count,
    count(*) - count(value) AS null_count,
    count(DISTINCT value) AS distinct_count,
    count(*) FILTER (regexp_full_match(value, '\d+')) AS digit_count,
    min(length(value))::INTEGER AS min_length,
    max(length(value))::INTEGER AS max_length,
    first(value ORDER BY uses DESC, value) AS top_value,
    max(uses) AS top_count
FROM counted
GROUP BY ALL
