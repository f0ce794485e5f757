-- The staged transactions with their flow's id and side, and the two tests that can still keep them out.
WITH routed AS MATERIALIZED {{unscreened_routes}}
SELECT * REPLACE (IF(reconciliation LIKE '%PAYMENTS' AND source NOT LIKE 'RDAP%', short_id, id) AS id),
    CASE
        WHEN source = 'EBRV' THEN 'reversal'
        WHEN source = 'EBRA' OR (source = 'SCTEF' AND reconciliation = 'INTERNAL PAYMENTS') THEN 'primary'
        ELSE 'counterpart'
    END AS side,
    IF(reconciliation = 'OUTGOING EFT', raw.destination_bank, raw.origin_bank) AS other_bank,
    source NOT LIKE 'EBR%' OR response_code IS NOT DISTINCT FROM '000' AS approved,
    (raw.destination_bank <> '0051') IS TRUE
        AND (trace NOT IN (SELECT trace FROM routed WHERE source = 'EBRA' AND from_test_originator)) IS NOT TRUE
        AS is_test
FROM routed
