-- Every row of the given staging tables as a standard transaction.
WITH staged AS {{given_staging}}
FROM {{staged_transactions}}
