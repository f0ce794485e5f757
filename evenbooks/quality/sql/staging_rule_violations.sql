WITH checked AS (
    SELECT table_name, reconciliation_date,
        count(*) OVER (PARTITION BY table_name, reconciliation_date) AS row_count,
        [
            IF(id IS NULL, 'missing_id', NULL),
            IF(id = '', 'zero_id', NULL),
            IF(NOT regexp_full_match(id, '\d*'), 'non_digit_id', NULL),
            IF(amount_text IS NULL, 'missing_amount', NULL),
            IF(amount_text IS NOT NULL AND amount IS NULL, 'malformed_amount', NULL),
            IF(amount <= 0, 'non_positive_amount', NULL),
            IF(event_time IS NULL, 'invalid_time', NULL)
        ] AS broken
    FROM {{given_transactions}}
)
SELECT table_name, reconciliation_date, rule_name, count(*) AS violations, row_count
FROM (SELECT *, unnest(broken) AS rule_name FROM checked)
WHERE rule_name IS NOT NULL
GROUP BY ALL
