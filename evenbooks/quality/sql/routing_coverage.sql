SELECT source, reconciliation_date,
    CASE
        WHEN reconciliation IS NOT NULL AND approved AND NOT is_test THEN reconciliation
        WHEN source = 'SCTEF' THEN 'unknown_code'
        WHEN raw.message_type IS DISTINCT FROM IF(source = 'EBRA', '0210', '0430') THEN 'other_message'
        WHEN NOT approved THEN 'not_approved'
        WHEN raw.destination_bank IS NULL THEN 'no_bank'
        WHEN raw.destination_bank = '0051' AND coalesce(raw.reference, '') NOT IN ('TEF ENT', 'PAGO')
            THEN 'other_product'
        WHEN is_test THEN 'test_trace'
        ELSE 'wrong_bin'
    END AS route,
    count(*) AS total, coalesce(sum(amount), 0)::DECIMAL(38, 0) AS amount
FROM {{given_candidates}}
WHERE source NOT LIKE 'RDAP%'
GROUP BY ALL
