WITH classified AS {{given_rows}}
SELECT reconciliation, reconciliation_date, id, amount, rn, status FROM {{staged_outcomes}}
