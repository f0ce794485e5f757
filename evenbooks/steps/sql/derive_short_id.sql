SELECT source, trace, short_id FROM {{given_transactions}} WHERE source NOT LIKE 'RDAP%'
