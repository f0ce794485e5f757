"""Statistics needed before matching, computed in a single pass over the in-scope records."""

from collections import Counter
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenbooks.functions.amounts import to_money
from evenbooks.operators.skew import (
    hot_keys_from_sample,
    hot_key_sample_threshold,
    sample_fraction,
)
from evenbooks.plans.results import source_stage
from evenbooks.schema import DATE, FLOW, MATCH_KEY
from evenbooks.sources.scratch import inline_or_materialize


class RecordStats(NamedTuple):
    """Control totals, row counts per date and hot keys.

    ``totals`` holds each side's record count, total amount and ``malformed`` amount count per flow and date.
    """

    totals: DataFrame
    date_sizes: Counter[date]
    hot_keys: DataFrame | None


def compute_record_stats(records_df: DataFrame) -> RecordStats:
    """Aggregate all records by source stage and, in the same pass, a small sample by match key to detect hot keys."""
    spark = records_df.sparkSession
    grouping_flags = F.when(
        F.rand(0) < sample_fraction(spark), F.lit([False, True])
    ).otherwise(F.lit([False]))
    by_key = F.col("by_key")
    group_cols = [
        F.when(~by_key, source_stage()).alias("stage"),
        F.when(by_key, F.struct("id", "amount")).alias("key"),
    ]
    counts_df = inline_or_materialize(
        records_df.withColumn("passes", grouping_flags)
        .withColumn("by_key", F.explode("passes"))
        .groupBy(FLOW, DATE, *group_cols)
        .agg(
            F.count("*").alias("total"),
            F.sum(to_money("amount")).alias("amount"),
            F.count_if("malformed").alias("malformed"),
        )
        .filter(F.isnull("key") | (F.col("total") >= hot_key_sample_threshold(spark)))
    )
    totals_df = counts_df.filter("key IS NULL").drop("key")
    date_counts = Counter()
    for day, total in totals_df.select(DATE, "total").collect():
        date_counts[day] += total
    frequent_keys_df = counts_df.filter(
        F.isnotnull("key")
        & (F.col("total") >= hot_key_sample_threshold(spark, date_counts.total()))
    )
    hits_df = frequent_keys_df.selectExpr(FLOW, DATE, "key.*", "total AS _hits")
    return RecordStats(
        totals_df,
        date_counts,
        hot_keys_from_sample(
            spark,
            hits_df.toArrow(),
            hits_df.select(*MATCH_KEY).schema,
            date_counts.total(),
        ),
    )
