WITH restated AS (
    WITH staged AS {{reloaded_staging}}, classified AS {{classified_staging}}
    FROM {{detail_of_classified}}
)
SELECT reconciliation, reconciliation_date, status, id, amount,
    count(*) FILTER (NOT is_after) AS rows_before, count(*) FILTER (is_after) AS rows_after
FROM (SELECT *, false AS is_after FROM {{recon_all_flows}} UNION ALL SELECT *, true FROM restated)
WHERE reconciliation_date IN (SELECT reconciliation_date FROM {{given_staging}})
GROUP BY ALL
HAVING rows_before <> rows_after
