SELECT raw.purge_date, transaction_date, transaction_time FROM {{given_transactions}} WHERE source = 'SCTEF'
