WITH ids AS (
    SELECT replace(written, 'k', 'K') AS tax_id, count(*) AS occurrences,
        min(reconciliation_date) AS first_date, max(reconciliation_date) AS last_date
    FROM (SELECT reconciliation_date, unnest([origin_rut, destination_rut]) AS written FROM {{given_transactions}})
    WHERE written IS NOT NULL
    GROUP BY ALL
), weighed AS (
    SELECT *, CASE WHEN regexp_full_match(tax_id, '\d+-[\dK]') THEN 11 - list_sum([
        (ascii(tax_id[-3 - place]) - 48) * (2 + place % 6) FOR place IN range(length(tax_id) - 2)
    ]) % 11 END AS remainder
    FROM ids
)
SELECT * EXCLUDE remainder,
    CASE remainder WHEN 11 THEN '0' WHEN 10 THEN 'K' ELSE remainder::VARCHAR END AS expected_check,
    CASE WHEN remainder IS NULL THEN 'bad_shape' WHEN tax_id[-1] = expected_check THEN 'valid' ELSE 'wrong_check' END
        AS verdict
FROM weighed
