WITH records AS (
    SELECT * EXCLUDE (rn, outcome) REPLACE (month AS reconciliation_date) FROM {{given_rows}}
)
SELECT reconciliation, month,
    count(*) FILTER (side = 'primary' AND outcome <> 'reversed') AS approved_rows,
    count(*) FILTER (side = 'primary' AND outcome = 'matched') AS "matched",
    count(*) FILTER (side = 'primary' AND outcome = 'break') AS primary_breaks,
    count(*) FILTER (side = 'counterpart' AND outcome = 'break') AS counterpart_breaks,
    coalesce(sum(amount) FILTER (side = 'primary' AND outcome = 'matched'), 0)::DECIMAL(38, 0) AS matched_amount,
    coalesce(sum(amount) FILTER (side = 'primary' AND outcome = 'break'), 0)::DECIMAL(38, 0) AS primary_break_amount,
    coalesce(sum(amount) FILTER (side = 'counterpart' AND outcome = 'break'), 0)::DECIMAL(38, 0)
        AS counterpart_break_amount
FROM {{classified_records}}
GROUP BY ALL
