"""Skew-handling code paths must produce the same results as the default paths."""

import random
from collections import namedtuple

import pytest
from pyspark.sql import functions as F

from evenbooks.operators.components import connected_components
from evenbooks.operators.nearest_first import pair_nearest_first
from evenbooks.operators.ordered import with_running_values
from evenbooks.operators.skew import explode_range, hot_keys, skew_aware_join
from evenbooks.session import create_local_df
from tests.support import brute_force
from tests.support.compare import assert_same_rows, rows, run_sql
from tests.support.expected import EXPECTED_RESULT_BUILDERS, assert_valid_cases

pytestmark = pytest.mark.usefixtures("everything_hot")

QUERIES_WITH_SKEW_HANDLING = [
    "classify_flow_rows",
    "recon_all_flows",
    "recon_resequenced",
    "union_stages",
    "double_charge_suspects",
    "sequence_gaps",
    "feed_line_quarantine",
    "break_root_causes",
    "break_holder_lookup",
    "declined_but_posted",
    "batched_posting_matching",
    "counterparty_scorecard",
    "audit_sample",
    "rule_change_impact",
]


@pytest.mark.parametrize("tables", ["tangled"])
@pytest.mark.parametrize("query", QUERIES_WITH_SKEW_HANDLING)
def test_query_matches_reference_sql(query_results, data_dirs, query, tables):
    assert_same_rows(query_results(query, tables), run_sql(data_dirs[tables], query))


@pytest.mark.parametrize("tables", ["tangled"])
@pytest.mark.parametrize("query", ["waterfall_matching", "payer_time_matching"])
def test_rule_matches_brute_force(query_results, data_dirs, query, tables):
    assert_same_rows(
        query_results(query, tables), EXPECTED_RESULT_BUILDERS[query](data_dirs[tables])
    )


@pytest.mark.parametrize(("query", "tables"), [("break_case_clusters", "tangled")])
def test_cases_are_connected_components_of_breaks(
    query_results, data_dirs, query, tables
):
    assert_valid_cases(query_results(query, tables), data_dirs[tables])


def test_null_key_can_be_hot(spark):
    df = create_local_df(
        spark, [(None,)] * 5 + [("busy",)] * 9 + [("quiet",)], "key string"
    )
    assert_same_rows(hot_keys(df, ["key"]), [(None,), ("busy",)])


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_skew_aware_join_matches_regular_join(spark, how):
    keys = [None] * 5 + ["busy"] * 9 + ["unknown"] * 6 + ["quiet", "rare"]
    probe_df = create_local_df(spark, enumerate(keys), "number int, key string")
    lookup_df = create_local_df(
        spark, [("busy", 1), ("quiet", 2), (None, 3)], "key string, value int"
    )
    assert_same_rows(
        skew_aware_join(probe_df, lookup_df, ["key"], how),
        probe_df.join(lookup_df, ["key"], how),
    )


def test_running_sums_and_last_values_carry_across_range_partitions(spark):
    input_rows = [
        (key, n, n if n % 3 else None, f"v{n}" if n % 17 == 1 else None)
        for key in (None, "a")
        for n in range(60)
    ]
    df = create_local_df(
        spark,
        input_rows + [("b", 0, 5, "x")],
        "key string, place int, amount bigint, mark string",
    )
    expected = [("b", 0, 5, "x", 0, None)]
    for key, position, amount, mark in input_rows:
        preceding = [row for row in input_rows if row[0] == key and row[1] < position]
        marks = [None, *(row[3] for row in preceding if row[3])]
        expected.append(
            (
                key,
                position,
                amount,
                mark,
                sum(row[2] or 0 for row in preceding),
                marks[-1],
            )
        )
    assert_same_rows(
        with_running_values(
            df, ["key"], ["place"], {"sum": "amount"}, {"last": "mark"}
        ),
        expected,
    )


def test_long_range_is_exploded_across_partitions(spark):
    ranges_df = create_local_df(
        spark,
        [("long", 3, 90), ("none", 5, 4)],
        "name string, first bigint, last bigint",
    )
    exploded_df = explode_range(ranges_df, F.col("first"), F.col("last"), "n")
    exploded_rows = rows(exploded_df.withColumn("task", F.spark_partition_id()))
    assert sorted(row.n for row in exploded_rows) == list(range(3, 91))
    assert len({row.task for row in exploded_rows}) > 2


def test_connected_components_of_chain_and_star_graphs(spark):
    chain = [(f"c{n}", f"c{n + 1}") for n in range(60)]
    star = [("hub", f"s{n}") for n in range(30)]
    edges = [*chain, *star, ("x", "y"), ("z", "z")]
    labelled_nodes = rows(
        connected_components(
            create_local_df(spark, edges, "node string, other string"),
            max_final_edges=12,
        )
    )
    components = brute_force.groups(
        labelled_nodes, lambda row: (row.component,)
    ).values()
    expected = brute_force.find_connected_components(
        {node for edge in edges for node in edge}, edges
    ) - {frozenset("z")}
    assert {
        frozenset(row.node for row in component) for component in components
    } == expected


def test_tiled_pairing_equals_greedy_matching(spark):
    rng = random.Random(1)
    Record = namedtuple("Record", "side name rn position")
    sides = ("primary", "counterpart")
    runs = [
        (
            "g",
            rng.choice(sides),
            f"{n:03}",
            1,
            rng.choice([1, 1, 3]),
            rng.randrange(-20, 20),
        )
        for n in range(120)
    ]
    runs += [
        ("g", side, None, 1, 2, 2**63 - 1 - offset) for offset, side in enumerate(sides)
    ]
    schema = "key string, side string, name string, first_rn bigint, size bigint, position bigint"
    runs_df = create_local_df(spark, runs, schema)
    records = [
        Record(side, name, rn + 1, position)
        for _, side, name, _, size, position in runs
        for rn in range(size)
    ]
    sort_keys = {
        (p, c): brute_force.nulls_first_key(
            abs(p.position - c.position), p.name, p.rn, c.name, c.rn
        )
        for p in records
        for c in records
        if (p.side, c.side) == sides and abs(p.position - c.position) <= 3
    }
    expected = [
        (p.name, p.rn, c.name, c.rn)
        for p, c in brute_force.match_greedily(sorted(sort_keys, key=sort_keys.get))
    ]
    pairs_df = pair_nearest_first(
        runs_df, ["key"], ["name"], reach=3, tile_queues=16, max_runs=12
    )
    actual_df = pairs_df.selectExpr(
        "primary.name AS p", "primary_rn", "counterpart.name AS c", "counterpart_rn"
    )
    assert_same_rows(actual_df, expected)
