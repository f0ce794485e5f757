-- Every in-scope row of the relation "staged" with its number and outcome.
WITH records AS {{flow_records}}
FROM {{classified_records}}
