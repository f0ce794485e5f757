-- Every row of the given staging tables with its flow, side and scope tests.
WITH staged AS {{given_staging}}
FROM {{candidate_records}}
