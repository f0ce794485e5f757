WITH sightings AS (
    SELECT origin_account AS account, origin_rut AS holder_rut, raw.origin_name AS holder_name,
        reconciliation_date AS seen_date
    FROM {{given_transactions}}
    WHERE source = 'EBRA' AND origin_account <> '' AND origin_rut <> ''
    QUALIFY row_number() OVER (PARTITION BY account, seen_date ORDER BY holder_rut, holder_name NULLS LAST) = 1
)
SELECT reconciliation, reconciliation_date, id, amount, rn, origin_account, holder_rut, holder_name, seen_date
FROM {{given_breaks}} ASOF LEFT JOIN sightings ON origin_account = account AND reconciliation_date >= seen_date
WHERE source = 'SCTEF'
