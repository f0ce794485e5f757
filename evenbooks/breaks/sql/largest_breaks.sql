SELECT reconciliation, reconciliation_date,
    (row_number() OVER (one_day ORDER BY abs(amount::HUGEINT) DESC, side, id NULLS FIRST, amount, rn))::INTEGER
        AS place,
    side, id, amount, rn, origin_account, event_time,
    abs(amount::HUGEINT) / nullif(sum(abs(amount::HUGEINT)) OVER one_day, 0) AS share
FROM {{given_breaks}}
WHERE amount IS NOT NULL
WINDOW one_day AS (PARTITION BY reconciliation, reconciliation_date)
QUALIFY place <= 10
