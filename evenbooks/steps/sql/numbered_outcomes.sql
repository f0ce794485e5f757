-- Every in-scope record with its number, detail fields and outcome.
SELECT reconciliation, reconciliation_date, side, id, amount, rn, transaction_date, transaction_time,
    origin_account, destination_account, origin_rut, destination_rut, outcome
FROM {{given_rows}}
