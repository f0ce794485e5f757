WITH records AS (
    SELECT * REPLACE ('OTHER PRODUCTS' AS reconciliation)
    FROM {{given_candidates}}
    WHERE (source = 'SCTEF' AND reconciliation IS NULL) OR (
        raw.message_type = IF(source = 'EBRA', '0210', '0430') AND approved
        AND raw.destination_bank = '0051' AND coalesce(raw.reference, '') NOT IN ('TEF ENT', 'PAGO')
    )
),
classified AS {{classified_records}}
FROM {{detail_of_classified}}
