SELECT source, amount_text, amount, amount_text IS NOT NULL AND amount IS NULL AS malformed FROM {{given_transactions}}
