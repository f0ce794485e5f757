-- The breaks of the given staging tables.
FROM {{given_rows}} WHERE outcome = 'break'
