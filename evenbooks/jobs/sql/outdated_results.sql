WITH before_load AS (FROM {{recon_summary}} UNION ALL BY NAME FROM {{recon_all_flows}}),
after_load AS (
    WITH staged AS {{reloaded_staging}}, classified AS {{classified_staging}}
    FROM {{summary_of_classified}} UNION ALL BY NAME FROM {{detail_of_classified}}
)
SELECT DISTINCT reconciliation, reconciliation_date, false AS half_written, true AS outdated
FROM ((FROM before_load EXCEPT ALL FROM after_load) UNION (FROM after_load EXCEPT ALL FROM before_load))
