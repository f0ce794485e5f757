"""Tests comparing rematching rules that SQL cannot express with brute-force reference implementations."""

import random
from collections import Counter

import pytest

from evenbooks.breaks.patterns import find_id_shifts
from evenbooks.plans.reconciliation import Reconciliation
from evenbooks.rematch.balanced_groups import group_balanced_breaks
from evenbooks.rematch.pairing import PAYER_FIELDS
from tests.support import brute_force
from tests.support.brute_force import groups, row_key
from tests.support.compare import assert_same_rows, rows, run_sql
from tests.support.expected import (
    EXPECTED_RESULT_BUILDERS,
    assert_valid_cases,
    breaks_in,
    net_amount,
)
from tests.support.records import DAY, NEXT_DAY, original, posting, make_staging_tables


@pytest.mark.parametrize("tables", ["tangled", "medium"])
@pytest.mark.parametrize("query", EXPECTED_RESULT_BUILDERS)
def test_rule_matches_brute_force(query_results, data_dirs, query, tables):
    expected = EXPECTED_RESULT_BUILDERS[query](data_dirs[tables])
    assert expected
    assert_same_rows(query_results(query, tables), expected)


@pytest.mark.parametrize("tables", ["tangled", "medium"])
@pytest.mark.parametrize("query", ["break_case_clusters"])
def test_cases_are_connected_components_of_breaks(
    query_results, data_dirs, query, tables
):
    assert_valid_cases(query_results(query, tables), data_dirs[tables])


@pytest.mark.parametrize(("query", "tables"), [("many_to_many_matching", "tangled")])
def test_many_to_many_groups_net_to_zero_and_cover_breaks_left_open_by_waterfall(
    query_results, data_dirs, query, tables
):
    result = rows(query_results(query, tables))
    open_breaks = [
        row
        for row, rule in brute_force.assign_waterfall_rules(
            breaks_in(data_dirs[tables])
        ).items()
        if rule == "open"
    ]
    assert Counter(map(row_key, result)) == Counter(map(row_key, open_breaks))
    assert all((row.basis == "open") == (row.group_id is None) for row in result)
    matched_groups = groups(result, lambda row: (row.group_id,)).values()
    assert any(len(group) > 2 for group in matched_groups)
    for group in matched_groups:
        assert net_amount(group) == 0
        assert {row.side for row in group} == {"primary", "counterpart"}
        assert (
            len(
                {
                    (row.reconciliation, row.reconciliation_date, row.basis)
                    for row in group
                }
            )
            == 1
        )
        assert (
            group[0].basis == "time_stretch" or len({row.payer for row in group}) == 1
        )
    assert extract_groups(result) == brute_force.find_balanced_groups(result)


def extract_groups(result):
    rows_by_group = groups(result, lambda row: (row.basis, row.group_id))
    return {
        (basis, frozenset(map(row_key, group)))
        for (basis, _), group in rows_by_group.items()
    }


def at(minute, record, payer="12345678"):
    """Return a copy of the record with the given payer and its time set to the given minute of its day."""
    ledger, row = record
    day = row["reconciliation_date"]
    time = divmod(minute, 60)
    ebra_fields = {
        "txn_timestamp": "{:%Y%m%d}{:02}{:02}".format(day, *time),
        "origin_account": payer,
    }
    return ledger, row | ebra_fields | {
        "purge_date": "{:%d/%m/%Y} {:02}:{:02}:00".format(day, *time),
        "from_acc": payer,
    }


def run_group_balanced(spark, records):
    return rows(
        group_balanced_breaks(
            Reconciliation(make_staging_tables(spark, *records)).breaks(*PAYER_FIELDS)
        )
    )


def test_balanced_groups_match_brute_force_with_many_coincidental_sums(spark):
    rng = random.Random(0)
    random_records = (
        rng.choice([original, posting])(n, rng.choice([-1, 1, 1, 2, 3, 5, 8]))
        for n in range(1, 900)
    )
    records = [
        at(rng.randrange(400), record, str(int(rng.paretovariate(0.3)) % 70))
        for record in random_records
    ]
    records += [at(n, (original, posting)[n % 2](n, 4, NEXT_DAY)) for n in range(1, 22)]
    result = run_group_balanced(spark, records)
    assert len({row.basis for row in result}) == 5
    assert extract_groups(result) == brute_force.find_balanced_groups(result)


def test_known_groups_are_found_regardless_of_preceding_records(spark):
    def generate_records(day, num_unrelated):
        originals_with_outlier = [
            original(1, 700, day),
            original(2, 9_999, day),
            original(3, 310, day),
        ]
        yield from (
            at(600, record)
            for record in [
                *originals_with_outlier,
                posting(4, 505, day),
                posting(5, 505, day),
            ]
        )
        yield from (at(700, original(100 + n, 2**n, day), "55") for n in range(20, 50))
        yield at(701, posting(99, 2**50 - 2**20, day), "55")
        yield from (
            at(800, original(6, 41, day), "66"),
            at(800, posting(7, 20, day), "77"),
        )
        yield at(801, posting(8, 21, day), None)
        yield from (
            at(300, original(9, 17, day), "88"),
            at(1300, posting(10, 17, day), "88"),
        )
        yield from (
            at(699, original(1000 + n, 3, day), "55") for n in range(num_unrelated)
        )

    unrelated_counts = {DAY: 0, NEXT_DAY: 15, DAY.replace(day=3): 10_000}
    actual = extract_groups(
        run_group_balanced(
            spark,
            [
                record
                for args in unrelated_counts.items()
                for record in generate_records(*args)
            ],
        )
    )
    for day in unrelated_counts:
        assert {
            basis: {int(key[3]) for key in keys}
            for basis, keys in actual
            if min(keys)[1] == day
        } == {
            "payer_stretch": {99, *range(120, 150)},
            "payer_sitting": {1, 3, 4, 5},
            "payer_total": {9, 10},
            "time_stretch": {6, 7, 8},
        }


def test_find_id_shifts_returns_one_row_per_run_of_shifted_postings(spark):
    def generate_shifted_records(trace_ids):
        yield from (original(trace_id, trace_id % 1000) for trace_id in trace_ids)
        yield from (
            posting(next_id, trace_id % 1000)
            for trace_id, next_id in zip(trace_ids, trace_ids[1:])
        )

    cross_channel_ids = [
        channel * 10**8 + serial
        for channel, serial in ((2, 500), (415, 501), (2, 503), (7, 504))
    ]
    large_shifts = [
        r
        for n in (60, 5_000, 900_000)
        for r in (original(n, n), posting(n + 700, n), original(n + 700, 1))
    ]
    isolated_shifts = [
        record
        for n in (2_100, 3_200, 4_300)
        for record in generate_shifted_records([n, n + 1])
    ]
    unknown_id_shifts = [
        record
        for n in (7_010, 7_012, 7_014)
        for record in (original(n, n), posting(n + 1, n))
    ]
    records = [
        *generate_shifted_records(range(10, 15)),
        *generate_shifted_records(cross_channel_ids),
        *large_shifts,
        *isolated_shifts,
        *unknown_id_shifts,
    ]
    reconciliation = Reconciliation(make_staging_tables(spark, *records))
    assert_same_rows(
        find_id_shifts(
            reconciliation.breaks(*PAYER_FIELDS), reconciliation.records(["primary"])
        ),
        [
            ("INCOMING EFT", DAY, 1, 10, 13, 4, 46),
            ("INCOMING EFT", DAY, 1, 500, 503, 3, 1504),
        ],
    )


@pytest.mark.parametrize(("query", "tables"), [("shifted_id_runs", "medium")])
def test_id_shifts_match_brute_force(query_results, data_dirs, query, tables):
    ids_sql = "SELECT reconciliation_date, unnest([id, short_id]) FROM {} WHERE source = 'EBRA'"
    ebra_ids = set(rows(run_sql(data_dirs[tables], "given_transactions", ids_sql)))
    shifts = []
    runs = []
    for primary, counterpart in brute_force.payer_time(breaks_in(data_dirs[tables])):
        if (
            all((row.id or "").isdecimal() for row in (primary, counterpart))
            and (counterpart[1], counterpart.id) in ebra_ids
        ):
            serial = int(primary.id[-8:])
            shift = int(counterpart.id[-8:]) - int(primary.id[-8:])
            if 1 <= abs(shift) <= 3:
                shifts.append(
                    ((*primary[:2], shift // abs(shift)), serial, primary.amount)
                )
    for key, serial, amount in sorted(shifts):
        if not runs or runs[-1][0] != key or serial - runs[-1][1][-1] > 20:
            runs.append((key, [], []))
        runs[-1][1].append(serial)
        runs[-1][2].append(amount)
    expected = [
        (*key, serials[0], serials[-1], len(serials), sum(amounts))
        for key, serials, amounts in runs
        if len(serials) >= 3 and serials[0] < serials[-1]
    ]
    assert expected
    assert_same_rows(query_results(query, tables), expected)
