WITH booked AS (
    SELECT *, CASE WHEN regexp_full_match(raw.accounting_date, '\d{8}') AND raw.accounting_date NOT LIKE '0000%'
        THEN try_strptime(raw.accounting_date, '%Y%m%d')::DATE END AS booking_date
    FROM {{given_transactions}}
    WHERE source LIKE 'RDAP%'
)
SELECT source, reconciliation_date, booking_date, count(*) AS total,
    coalesce(sum(amount), 0)::DECIMAL(38, 0) AS amount,
    coalesce(sum(amount) FILTER (response_code = '000'), 0)::DECIMAL(38, 0) AS approved_amount,
    date_trunc('month', booking_date) <> date_trunc('month', reconciliation_date) AS other_month
FROM booked
GROUP BY source, reconciliation_date, booking_date
