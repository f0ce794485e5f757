SELECT reconciliation, reconciliation_date, side, id, amount, rn, outcome, origin_account, destination_account,
    origin_rut, destination_rut, event_time, other_bank, response_code
FROM {{given_rows}}
