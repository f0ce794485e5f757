"""Tests for the physical plan properties that determine how the jobs scale."""

import re

import pytest
from pyspark.sql import functions as F

from evenbooks.jobs.reconcile import store_results
from evenbooks.operators.matching import classify
from evenbooks.operators.nearest_first import pair_nearest_first
from evenbooks.operators.ordered import range_partition
from evenbooks.operators.placement import repartition_by_date
from evenbooks.operators.skew import HOT_KEY_ROWS_SETTING, hot_keys
from evenbooks.plans.flows import DEFAULT_BANK
from evenbooks.plans.reconciliation import Reconciliation
from evenbooks.rematch.pairing import carry_forward, within_tolerance
from evenbooks.session import run_concurrently
from evenbooks.sources.filesystem import FileSystem
from evenbooks.sources.ledgers import EBRA, LEDGERS
from evenbooks.sources.scratch import (
    materialize,
    inline_or_materialize,
    drop_working_tables,
    scratch_scope,
)
from tests.support.compare import get_physical_plan, rows
from tests.support.effort import effort
from tests.support.records import DAY, NEXT_DAY, original, posting, make_staging_tables


@pytest.fixture
def reconciliation(spark, data_dirs, configure):
    configure("spark.sql.maxMetadataStringLength", 2000)
    return Reconciliation.from_folder(spark, data_dirs["small"])


def count_shuffles(plan):
    return len(re.findall(r"\bExchange ", plan))


@pytest.mark.parametrize(
    "view",
    [lambda r: r.detail(True), lambda r: r.pairs("event_time"), Reconciliation.keys],
)
def test_matching_all_flows_uses_one_scan_per_table_one_shuffle_and_no_python_udfs(
    reconciliation, view
):
    plan = get_physical_plan(view(reconciliation))
    assert (plan.count("FileScan"), count_shuffles(plan)) == (5, 1)
    assert not re.search("Python|Cartesian|NestedLoop|SortMergeJoin", plan)


def test_full_run_scans_each_table_at_most_twice_plus_ebra_once_for_test_traces(
    spark, reconciliation, store
):
    row_counts = {ledger: reconciliation.staged(ledger).count() for ledger in LEDGERS}
    with effort(spark) as metrics:
        written_counts = store_results(reconciliation, store)
    assert (
        sum(row_counts.values())
        < metrics.read
        <= 2 * sum(row_counts.values()) + row_counts[EBRA] + sum(written_counts) * 2
    )


def test_summary_uses_partial_aggregation_and_prunes_payload_columns(reconciliation):
    plan = get_physical_plan(reconciliation.summary())
    assert "partial_count" in plan
    assert not re.search("Window|Sort|origin_rut|purge_date|transdtime", plan)


@pytest.mark.parametrize("rule", [carry_forward, within_tolerance])
def test_sequential_rule_uses_single_arrow_udf(reconciliation, rule):
    assert re.findall(
        r"\w+EvalPython", get_physical_plan(rule(reconciliation.break_runs()))
    ) == ["ArrowEvalPython"]


@pytest.mark.parametrize("rule", [carry_forward, within_tolerance])
def test_groups_with_one_run_per_side_skip_python_solver(spark, rule, monkeypatch):
    for solver in ("nearest_first.pair_queues", "oldest_first.clear_queues"):
        monkeypatch.setattr(f"evenbooks.operators.{solver}", lambda *_, **__: 1 / 0)
    in_range = [
        original(1, 500),
        posting(1, 510),
        original(2),
        posting(2, day=NEXT_DAY),
    ]
    out_of_range = [
        original(3, 500),
        posting(3, 900),
        original(4),
        posting(4, day=NEXT_DAY.replace(day=20)),
    ]
    assert (
        len(
            rows(
                rule(
                    Reconciliation(
                        make_staging_tables(spark, *in_range, *out_of_range)
                    ).break_runs()
                )
            )
        )
        == 1
    )


def test_pairing_writes_scale_linearly_with_chain_length(spark):
    def count_rows_written(length):
        side_expr = "IF(id % 2 = 0, 'counterpart', 'primary') AS side"
        chain_df = spark.range(length).selectExpr(
            "0 AS key",
            "id",
            side_expr,
            "1L AS first_rn",
            "1L AS size",
            "id AS position",
        )
        with effort(spark) as metrics:
            pairs_df = pair_nearest_first(
                chain_df, ["key"], ["id"], reach=1, tile_queues=100, max_runs=100
            )
        assert sorted(rows(pairs_df.select("counterpart.id", "primary.id"))) == [
            (n, n + 1) for n in range(0, length, 2)
        ]
        return metrics.written

    assert count_rows_written(400) <= 2.1 * count_rows_written(200)


def test_scope_predicates_are_pushed_down(reconciliation):
    plan = get_physical_plan(
        Reconciliation(reconciliation.staging, [DEFAULT_BANK.incoming_eft()]).detail()
    )
    for pushed_filter in (
        "EqualTo(message_type,0210)",
        "EqualTo(destination_bank,0051)",
        "In(proc_code",
    ):
        assert pushed_filter in plan


def test_reconciling_one_date_prunes_other_partitions(spark, store):
    store.import_staging(make_staging_tables(spark, original(), original(day=NEXT_DAY)))
    plan = get_physical_plan(Reconciliation(store.staged(), dates=[DAY]).detail())
    assert re.search(rf"PartitionFilters: \[[^\]]*{DAY}", plan)


def test_repartition_by_date_creates_balanced_partitions_with_few_dates_each(
    spark, monkeypatch
):
    monkeypatch.setattr("evenbooks.session.ROWS_PER_TASK", 1000)
    records_df = spark.range(300_000).select(
        "id", F.date_add(F.lit(DAY), F.expr("int(least(id % 30, 20))")).alias("day")
    )
    repartitioned_df = repartition_by_date(
        records_df, "day", ["id"], dict(rows(records_df.groupBy("day").count()))
    )
    partition_stats = rows(
        repartitioned_df.groupBy(F.spark_partition_id()).agg(
            F.count("*"), F.count_distinct("day")
        )
    )
    assert 300 <= len(partition_stats) < 300 + spark.sparkContext.defaultParallelism
    assert all(
        size == pytest.approx(300_000 / len(partition_stats), rel=0.2)
        and num_dates <= 2
        for _, size, num_dates in partition_stats
    )


def test_uniformly_distributed_keys_are_not_hot_above_row_threshold(spark, configure):
    configure(HOT_KEY_ROWS_SETTING, 1000)
    assert hot_keys(spark.range(200_000).selectExpr("id % 50 AS key"), ["key"]) is None


def test_key_exceeding_rows_per_task_is_split_even_with_few_shuffle_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr("evenbooks.session.ROWS_PER_TASK", 1000)
    records_df = spark.range(1_000_000).selectExpr(
        "IF(id % 40 = 0, -1, id) AS key", "'primary' AS side", "id AS payload"
    )
    classified_df = classify(records_df, ["key"], ["payload"]).withColumn(
        "task", F.spark_partition_id()
    )
    assert rows(hot_keys(records_df, ["key"])) == [(-1,)]
    assert (
        max(
            size
            for _, size in rows(
                classified_df.filter("key = -1").groupBy("task").count()
            )
        )
        < 10_000
    )
    partitioned_df = range_partition(
        records_df.filter("key = -1"), ["key"], ["payload"]
    )
    assert (
        max(size for _, size in rows(partitioned_df.groupBy("_slice").count())) < 1500
    )


@pytest.mark.parametrize("payload", ["0", "id"], ids=["exact copies", "distinct rows"])
def test_hot_key_rows_are_spread_across_partitions(spark, configure, payload):
    configure(HOT_KEY_ROWS_SETTING, 10_000)
    configure("spark.sql.shuffle.partitions", 16)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    size = 900_000
    side_expr = "IF(id % 2 = 0, 'primary', 'counterpart') AS side"
    records_df = spark.range(size).selectExpr(
        "IF(id % 3 = 0, -1, id) AS key", side_expr, f"{payload} AS payload"
    )
    classified_df = classify(records_df, ["key"], ["payload"])
    hot_df = classified_df.withColumn("task", F.spark_partition_id()).filter("key = -1")
    partition_stats = rows(
        hot_df.groupBy("task").agg(
            F.count_if(F.expr("outcome = 'matched'")), F.sum("rn")
        )
    )
    assert sum(matched for _, matched, _ in partition_stats) == size // 3
    assert sum(rn_sum for _, _, rn_sum in partition_stats) == size // 6 * (
        size // 6 + 1
    )
    assert max(matched for _, matched, _ in partition_stats) < size // 6


def test_working_tables_are_written_to_shared_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        checkpoint_dir.removeprefix("file:") in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_scope_drops_only_working_tables_created_inside_it(spark):
    outside_df = materialize(spark.range(3))
    with scratch_scope(spark):
        (inside_df,) = run_concurrently(spark, [lambda: materialize(spark.range(3))])
    fs = FileSystem(spark, outside_df.inputFiles()[0])
    assert all(map(fs.exists, outside_df.inputFiles()))
    assert not any(map(fs.exists, inside_df.inputFiles()))


def test_drop_working_tables_keeps_tables_with_explicit_path(spark, tmp_path):
    working_df = materialize(spark.range(3))
    explicit_path_df = materialize(spark.range(3), str(tmp_path / "given"))
    fs = FileSystem(spark, str(tmp_path))
    drop_working_tables(working_df, explicit_path_df)
    assert not any(map(fs.exists, working_df.inputFiles()))
    assert explicit_path_df.count() == 3


def test_result_too_large_to_inline_is_computed_and_materialized_once(
    spark, monkeypatch
):
    monkeypatch.setattr("evenbooks.sources.scratch.MAX_PINNED_ROWS", 10)
    source_df = materialize(spark.range(10_000))
    with effort(spark) as metrics:
        materialized_df = inline_or_materialize(
            source_df.groupBy(F.expr("id % 100 AS key")).count()
        )
        assert inline_or_materialize(materialized_df) is materialized_df
    assert metrics.read < 11_000 and metrics.written == 100
