-- The staged transactions with the flow that would take them, were they approved and no test.
SELECT *,
    CASE
        WHEN source = 'RDAP 1172' THEN 'INCOMING PAYMENTS'
        WHEN source = 'RDAP 1178' OR raw.proc_code IN ('333123', '333234', '333345') THEN 'INTERNAL PAYMENTS'
        WHEN raw.proc_code IN ('222123', '222234', '222345') THEN 'INCOMING EFT'
        WHEN raw.proc_code IN ('111123', '111234', '111456') THEN 'OUTGOING EFT'
        WHEN raw.message_type = IF(source = 'EBRA', '0210', '0430') THEN CASE
            WHEN raw.destination_bank <> '0051' AND (source = 'EBRA' OR NOT to_payment_bin) THEN 'OUTGOING EFT'
            WHEN raw.destination_bank = '0051' AND raw.reference = 'TEF ENT' AND NOT to_payment_bin THEN 'INCOMING EFT'
            WHEN raw.destination_bank = '0051' AND raw.reference = 'PAGO' AND to_payment_bin THEN 'INCOMING PAYMENTS'
        END
    END AS reconciliation
FROM (
    SELECT *,
        bin IN ('000945732', '000913765', '000375654') AS to_payment_bin,
        (raw.origin_rut = '254568785' AND raw.origin_account = '645459783214' AND raw.origin_name = 'CMT') IS TRUE
            AS from_test_originator
    FROM {{staged_transactions}}
)
