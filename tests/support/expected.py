"""Brute-force expected results for queries that cannot be expressed in SQL."""

from functools import cache

from tests.support import brute_force
from tests.support.brute_force import time_gap_seconds, groups, payer, row_key
from tests.support.compare import rows, run_sql


@cache
def breaks_in(data_dir):
    return [
        row
        for row in rows(run_sql(data_dir, "classify_flow_rows"))
        if row.outcome == "break"
    ]


def expected_carry_forward(data_dir):
    return [
        (
            old.reconciliation,
            old.id,
            old.amount,
            old.side,
            old.reconciliation_date,
            old.rn,
        )
        + (
            new.reconciliation_date,
            new.rn,
            (new.reconciliation_date - old.reconciliation_date).days,
        )
        for old, new in brute_force.carry_forward(breaks_in(data_dir))
    ]


def expected_tolerance(data_dir):
    return [
        (
            p.reconciliation,
            p.reconciliation_date,
            p.id,
            p.amount,
            p.rn,
            c.amount,
            c.rn,
            c.amount - p.amount,
        )
        for p, c in brute_force.tolerance(breaks_in(data_dir))
    ]


def expected_payer_time(data_dir):
    return [
        (
            p.reconciliation,
            p.reconciliation_date,
            p.amount,
            p.id,
            p.rn,
            c.id,
            c.rn,
            payer(p),
            time_gap_seconds(p, c),
        )
        for p, c in brute_force.payer_time(breaks_in(data_dir))
    ]


def expected_waterfall(data_dir):
    return [
        (*row_key(row), rule)
        for row, rule in brute_force.assign_waterfall_rules(breaks_in(data_dir)).items()
    ]


def expected_aging(data_dir):
    ((as_of_date,),) = rows(
        run_sql(
            data_dir, "classify_flow_rows", "SELECT max(reconciliation_date) FROM {}"
        )
    )
    cleared = {
        row for pair in brute_force.carry_forward(breaks_in(data_dir)) for row in pair
    }
    age_buckets = {"0-1": 1, "2-7": 7, "8-30": 30, "31-90": 90, "91+": 10**6}

    def get_age_bucket(row):
        return next(
            name
            for name, max_days in age_buckets.items()
            if (as_of_date - row.reconciliation_date).days <= max_days
        )

    open_breaks = groups(
        set(breaks_in(data_dir)) - cleared,
        lambda row: (row.reconciliation, row.side, get_age_bucket(row)),
    )
    return [
        (
            *key,
            len(group),
            sum(row.amount or 0 for row in group),
            min(row.reconciliation_date for row in group),
        )
        for key, group in open_breaks.items()
    ]


EXPECTED_RESULT_BUILDERS = {
    "carry_forward_matching": expected_carry_forward,
    "amount_tolerance_matching": expected_tolerance,
    "payer_time_matching": expected_payer_time,
    "waterfall_matching": expected_waterfall,
    "break_aging": expected_aging,
}


def net_amount(group):
    return sum(
        (row.amount or 0) * (1 if row.side == "primary" else -1) for row in group
    )


def assert_valid_cases(result, data_dir):
    breaks = breaks_in(data_dir)
    by_id = groups(breaks, lambda row: (row.reconciliation, row.id or None))
    by_payment = groups(
        breaks,
        lambda row: (row.reconciliation_date, row.origin_account or None, row.amount),
    )
    expected = brute_force.find_connected_components(
        breaks, [*by_id.values(), *by_payment.values()]
    )
    cases = groups(rows(result), lambda row: (row.case_id,)).values()
    assert result.num_rows == len(breaks)
    assert {frozenset(map(row_key, case)) for case in cases} == {
        frozenset(map(row_key, case)) for case in expected
    }
    for case in cases:
        expected_stats = (
            len(case),
            min(row.reconciliation_date for row in case),
            net_amount(case),
        )
        assert {
            (row.case_size, row.case_first_date, row.case_net_amount) for row in case
        } == {expected_stats}
