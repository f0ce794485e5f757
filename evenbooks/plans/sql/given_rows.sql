-- Every in-scope row of the given staging tables with its number and outcome.
WITH staged AS {{given_staging}}
SELECT *, strftime(reconciliation_date, '%Y-%m') AS month FROM {{classified_staging}}
