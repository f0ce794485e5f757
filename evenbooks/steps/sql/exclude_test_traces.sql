SELECT * FROM {{clearing_rows}}
WHERE destination_bank <> '0051'
    AND trace_id <> ALL (SELECT trace FROM {{given_candidates}} WHERE source = 'EBRA' AND from_test_originator)
