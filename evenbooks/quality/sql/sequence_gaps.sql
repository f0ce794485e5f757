WITH present AS (
    SELECT source, TRY_CAST(trace AS BIGINT) AS number, min(reconciliation_date) AS seen
    FROM {{given_transactions}}
    WHERE source LIKE 'RDAP%' AND regexp_full_match(trace, '\d{1,8}') AND id <> ''
    GROUP BY ALL
)
SELECT source, number + 1 AS gap_start, lead(number) OVER upwards - 1 AS gap_end, gap_end - number AS missing,
    seen AS date_before, lead(seen) OVER upwards AS date_after
FROM present
WINDOW upwards AS (PARTITION BY source ORDER BY number)
QUALIFY missing > 0
