SELECT *, destination_account[10:18] AS bin, bin IN ('000945732', '000913765', '000375654') AS to_payment_bin
FROM {{clearing_rows}}
WHERE destination_account IS NOT NULL
