-- Reconciling again without the reversals and what they cancelled numbers the survivors from 1.
WITH records AS (SELECT * EXCLUDE (rn, outcome) FROM {{given_rows}} WHERE outcome IN ('matched', 'break')),
classified AS {{classified_records}}
FROM {{detail_of_classified}}
