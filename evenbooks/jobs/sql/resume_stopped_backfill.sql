WITH classified AS {{backfilled_rows}}
SELECT reconciliation, reconciliation_date,
    count(*) FILTER (place >= 5) AS inserted_detail,
    count(DISTINCT status) AS inserted_summary,
    count(*) FILTER (status LIKE '%NOT MATCHED%') AS unmatched_rows,
    coalesce(sum(amount) FILTER (place >= 5), 0)::DECIMAL(38, 0) AS detail_amount
FROM {{staged_outcomes}}
GROUP BY ALL
