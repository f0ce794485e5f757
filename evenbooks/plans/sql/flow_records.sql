-- The staged transactions that are in a flow's scope.
SELECT * EXCLUDE raw FROM {{candidate_records}} WHERE reconciliation IS NOT NULL AND approved AND NOT is_test
