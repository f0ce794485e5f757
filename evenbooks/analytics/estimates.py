"""Approximate aggregations using mergeable sketches, for queries whose exact result would need a full shuffle."""

from collections.abc import Iterator
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from evenbooks.functions.identifiers import is_non_empty
from evenbooks.functions.times import to_year_month, seconds_between
from evenbooks.operators.matching import is_side
from evenbooks.operators.per_group import register_pickle_by_value
from evenbooks.plans.normalize import normalize
from evenbooks.plans.reconciliation import Reconciliation
from evenbooks.schema import COUNTERPART, DATE, FLOW, PRIMARY
from evenbooks.sources.ledgers import EBRA
from evenbooks.sources.scratch import create_scratch_folder
from evenbooks.sources.store import DatePartitionedTable
from evenbooks.sources.tables import TableFolder

# Sketches keep 2**14 registers or hashes, for a standard error of 0.8%.
SKETCH_LG_K = 14
PAYER_SKETCH_SCHEMA = {
    FLOW: "string",
    DATE: "date",
    "sketch": "binary",
    "total": "bigint",
}


def write_payer_sketches(
    reconciliation: Reconciliation, table: DatePartitionedTable
) -> None:
    """Write one HyperLogLog sketch of payer accounts per flow and date, overwriting those date partitions."""
    payments = reconciliation.records([PRIMARY]).where(is_non_empty("origin_account"))
    sketch = F.hll_sketch_agg("origin_account", SKETCH_LG_K).alias("sketch")
    table.replace(
        payments.groupBy(FLOW, DATE).agg(sketch, F.count("*").alias("total")),
        reconciliation.dates or (),
    )


def estimate_distinct_payers(sketches: DataFrame) -> DataFrame:
    """Estimate each flow's distinct payers per day, per month and overall by merging the daily sketches."""
    periods = F.explode(
        F.array(F.col(DATE).cast("string"), to_year_month(DATE), F.lit("ALL"))
    )
    return (
        sketches.withColumn("period", periods)
        .groupBy(FLOW, "period")
        .agg(
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("payers"),
            F.sum("total").alias("total"),
        )
    )


def estimate_delay_quantiles(
    reconciliation: Reconciliation, rank_error: float = 0.001
) -> DataFrame:
    """Estimate each flow's p50, p95 and p99 transaction-to-posting delay in seconds, per month and overall."""
    delay = seconds_between(
        F.col("primary_event_time"), F.col("counterpart_event_time")
    ).alias("delay")
    delays = reconciliation.pairs("event_time").select(FLOW, DATE, delay).dropna()
    quantiles = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
    estimates = F.percentile_approx(
        "delay", list(quantiles.values()), round(1 / rank_error)
    )
    return (
        delays.withColumn(
            "period", F.explode(F.array(to_year_month(DATE), F.lit("ALL")))
        )
        .groupBy(FLOW, "period")
        .agg(
            F.count("*").alias("pairs"),
            *(
                estimates[index].cast("double").alias(name)
                for index, name in enumerate(quantiles)
            ),
            F.max("delay").alias("max_delay"),
        )
    )


def find_heavy_hitter_payers(
    originals: DataFrame, min_share: float = 0.005, max_error: float = 0.0005
) -> DataFrame:
    """Return all accounts that send at least ``min_share`` of a month's messages.

    Accounts below ``min_share - max_error`` are never returned. Each task builds one Misra-Gries
    summary per month, and the summaries are merged by addition (Agarwal et al., "Mergeable
    summaries", 2012). Counts are never overestimated, and are underestimated by at most
    ``max_error`` of the month's rows.
    """
    register_pickle_by_value()
    messages = normalize(
        originals, EBRA, to_year_month(DATE).alias("month"), "origin_account"
    )
    payers = messages.where(is_non_empty("origin_account"))
    summarize_partition = partial(
        _summarize_frequent_accounts, counters=round(1 / max_error)
    )
    summaries = payers.mapInPandas(
        summarize_partition, "month string, origin_account string, rows bigint"
    )
    counts = summaries.groupBy("month", "origin_account").agg(
        F.sum("rows").alias("estimated_rows")
    )
    # The monthly total row ranks first, and at most 1 / (min_share - max_error) accounts can qualify.
    rank_window = Window.partitionBy("month").orderBy(F.desc("estimated_rows"))
    ranked = counts.withColumn("place", F.row_number().over(rank_window))
    candidates = ranked.where(F.col("place") <= int(1 / (min_share - max_error)) + 2)
    return (
        candidates.withColumn("month_rows", F.first("estimated_rows").over(rank_window))
        .where(
            F.isnotnull("origin_account")
            & (F.col("estimated_rows") >= (min_share - max_error) * F.col("month_rows"))
        )
        .drop("place")
    )


def _summarize_frequent_accounts(
    batches: Iterator[pd.DataFrame], counters: int
) -> Iterator[pd.DataFrame]:
    """Yield a Misra-Gries summary per month: up to ``counters`` accounts, plus the row count under a null account."""
    counts_by_month: dict[str, pd.Series] = {}
    rows_by_month: dict[str, int] = {}
    for batch in batches:
        for month, accounts in batch.groupby("month")["origin_account"]:
            counts = (
                pd.concat([counts_by_month.get(month), accounts.value_counts()])
                .groupby(level=0, sort=False)
                .sum()
            )
            if len(counts) > counters:
                counts -= counts.nlargest(counters + 1).iloc[-1]
            counts_by_month[month] = counts[counts > 0]
            rows_by_month[month] = rows_by_month.get(month, 0) + len(accounts)
    for month, counts in counts_by_month.items():
        yield pd.DataFrame(
            {
                "month": month,
                "origin_account": [None, *counts.index],
                "rows": [rows_by_month[month], *counts],
            }
        )


def estimate_key_overlap(reconciliation: Reconciliation) -> DataFrame:
    """Estimate the distinct keys in each ledger and in their intersection per flow and date, using theta sketches."""
    sides = (PRIMARY, COUNTERPART)
    keyed_records = reconciliation.records(sides).dropna(subset=["id", "amount"])
    hashed_keys = keyed_records.select(
        FLOW, DATE, "side", F.xxhash64("id", "amount").alias("key")
    )
    sketches = hashed_keys.groupBy(FLOW, DATE).agg(
        *(F.count_if(is_side(side)).alias(f"{side}_rows") for side in sides),
        *(
            F.theta_sketch_agg(F.when(is_side(side), F.col("key")), SKETCH_LG_K).alias(
                side
            )
            for side in sides
        ),
    )
    return sketches.withColumn("shared", F.theta_intersection(*sides)).select(
        FLOW,
        DATE,
        *(f"{side}_rows" for side in sides),
        *(
            F.theta_sketch_estimate(sketch).alias(f"{sketch}_keys")
            for sketch in (*sides, "shared")
        ),
    )


def approx_distinct_payers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct payer accounts in each flow per day, per month and overall."""
    table = DatePartitionedTable(
        spark, create_scratch_folder(spark, "payers"), PAYER_SKETCH_SCHEMA, totals=True
    )
    write_payer_sketches(Reconciliation.from_folder(spark, data_dir), table)
    return estimate_distinct_payers(table.read())


def approx_posting_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail posting delays."""
    return estimate_delay_quantiles(Reconciliation.from_folder(spark, data_dir))


def approx_heavy_payers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter payer accounts, whose errors would cause a large number of breaks."""
    return find_heavy_hitter_payers(TableFolder(spark, data_dir)[EBRA.table])


def approx_key_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily key overlap between ledgers, to catch a wrong or partial file before a full run."""
    return estimate_key_overlap(Reconciliation.from_folder(spark, data_dir))
