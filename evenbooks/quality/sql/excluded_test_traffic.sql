WITH candidates AS {{given_candidates}}
SELECT source, reconciliation_date, trace AS trace_id, amount, from_test_originator, (
    SELECT min(tests.reconciliation_date) FROM candidates AS tests
    WHERE tests.source = 'EBRA' AND tests.from_test_originator AND tests.trace = candidates.trace
) AS first_test_date
FROM candidates
WHERE reconciliation = 'OUTGOING EFT' AND approved AND is_test
