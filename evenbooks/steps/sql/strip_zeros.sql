SELECT source, trace, id FROM {{given_transactions}}
