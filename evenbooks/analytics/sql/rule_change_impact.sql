WITH candidates AS {{given_candidates}},
usual AS (FROM candidates WHERE reconciliation IS NOT NULL AND approved),
scoped AS (
    SELECT *, 'baseline' AS scenario FROM usual WHERE NOT is_test
    UNION ALL
    SELECT *, 'approved_bank_records' FROM usual
    WHERE NOT is_test AND (source NOT LIKE 'RDAP%' OR response_code = '000')
    UNION ALL
    SELECT * REPLACE (coalesce(reconciliation, 'OUTGOING EFT') AS reconciliation), 'any_bin_reversals'
    FROM candidates
    WHERE approved AND NOT is_test AND (
        reconciliation IS NOT NULL OR (source = 'EBRV' AND raw.message_type = '0430' AND raw.destination_bank <> '0051')
    )
    UNION ALL
    SELECT *, 'same_day_test_traces' FROM usual
    WHERE reconciliation <> 'OUTGOING EFT' OR source = 'SCTEF' OR NOT EXISTS (
        FROM candidates AS tests
        WHERE tests.source = 'EBRA' AND tests.from_test_originator
            AND tests.reconciliation_date = usual.reconciliation_date AND (tests.trace <> usual.trace) IS NOT TRUE
    )
),
records AS (SELECT * REPLACE (scenario || reconciliation AS reconciliation), reconciliation AS flow FROM scoped),
counted AS (
    SELECT flow, strftime(reconciliation_date, '%Y-%m') AS month, side, outcome,
        IF(scenario = 'baseline', -1, 1) AS weight,
        unnest(IF(
            scenario = 'baseline', ['any_bin_reversals', 'same_day_test_traces', 'approved_bank_records'], [scenario]
        )) AS scenario
    FROM {{classified_records}}
)
SELECT scenario, flow AS reconciliation, month,
    count(*) FILTER (weight = 1 AND side = 'primary' AND outcome = 'matched') AS "matched",
    count(*) FILTER (weight = 1 AND side = 'primary' AND outcome = 'break') AS primary_breaks,
    count(*) FILTER (weight = 1 AND side = 'counterpart' AND outcome = 'break') AS counterpart_breaks,
    sum(IF(side = 'primary' AND outcome = 'matched', weight, 0))::BIGINT AS matched_change,
    sum(IF(side = 'primary' AND outcome = 'break', weight, 0))::BIGINT AS primary_breaks_change,
    sum(IF(side = 'counterpart' AND outcome = 'break', weight, 0))::BIGINT AS counterpart_breaks_change
FROM counted
GROUP BY ALL
