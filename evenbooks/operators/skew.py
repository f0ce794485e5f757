"""Hot key detection and data skew handling.

A placeholder ID, a payroll account or a replayed file can put a large share of all rows
under one key. Operators that shuffle by key call :func:`hot_keys` first.
Usually there are none and the standard plan is used; otherwise only the hot keys take a
separate, skew-aware path. Both paths are exact, so sampling affects performance but never results.
"""

from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from evenbooks import session
from evenbooks.session import get_parallelism
from evenbooks.sources.scratch import materialize

HOT_KEY_ROWS_SETTING = "spark.evenbooks.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 25_000
# A key is hot once it reaches this fraction of an average task's rows. The threshold is capped at the target rows per task.
HOT_TASK_SHARE = 0.5
# Expected number of sampled rows for the smallest hot key.
HOT_KEY_SAMPLE_HITS = 50
# Enough for a trillion rows. Beyond this limit, the least frequent hot keys use the standard plan.
MAX_HOT_KEYS = 500_000


def sample_fraction(spark: SparkSession) -> float:
    """Return the sampling fraction needed to detect hot keys."""
    return min(1.0, HOT_KEY_SAMPLE_HITS / _min_hot_key_rows(spark))


def hot_key_sample_threshold(spark: SparkSession, all_rows: float = 0) -> float:
    """Return the sample count at which a key is hot, for a dataset of ``all_rows`` rows."""
    task_row_threshold = min(
        all_rows * HOT_TASK_SHARE / get_parallelism(spark), session.ROWS_PER_TASK
    )
    return max(_min_hot_key_rows(spark), task_row_threshold) * sample_fraction(spark)


def _min_hot_key_rows(spark: SparkSession) -> int:
    return min(
        int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS))),
        session.ROWS_PER_TASK,
    )


def hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the keys that would overload a task, with a broadcast hint, or None if there are none."""
    spark, keys = rows.sparkSession, list(keys)
    sample_df = rows.select(*keys).sample(sample_fraction(spark), seed=0)
    top_counts = (
        sample_df.groupingSets([keys, []], *keys)
        .agg(F.count("*").alias("_hits"), (F.grouping_id() != 0).alias("_is_total"))
        .filter(F.col("_hits") >= hot_key_sample_threshold(spark))
        .orderBy(F.desc("_hits"))
        .limit(MAX_HOT_KEYS + 1)
        .toArrow()
    )
    estimated_rows = (pc.max(top_counts["_hits"]).as_py() or 0) / sample_fraction(spark)
    return hot_keys_from_sample(
        spark,
        top_counts.filter(~pc.field("_is_total")),
        sample_df.schema,
        estimated_rows,
    )


def hot_keys_from_sample(
    spark: SparkSession, sampled: pa.Table, keys: StructType, all_rows: float
) -> DataFrame | None:
    """Like :func:`hot_keys`, but use precomputed sample counts (``_hits``) of the frequent keys."""
    hot_counts = sampled.filter(
        pc.field("_hits") >= hot_key_sample_threshold(spark, all_rows)
    ).sort_by([("_hits", "descending")])
    return (
        F.broadcast(
            spark.createDataFrame(hot_counts.select(keys.names)[:MAX_HOT_KEYS], keys)
        )
        if hot_counts.num_rows
        else None
    )


def split_by_keys(rows: DataFrame, keys_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose key is not in ``keys_df`` and those whose key is."""
    return (
        null_safe_join(rows, keys_df, keys_df.columns, "left_anti"),
        null_safe_join(rows, keys_df, keys_df.columns, "left_semi"),
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left equi-join that treats null keys as equal, as ``groupBy`` does."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(
        right.withColumnsRenamed(right_aliases), join_conditions, how
    ).drop(*right_aliases.values())


def skew_aware_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join rows to a lookup table with at most one row per key. Hot keys use a broadcast join to avoid a shuffle."""
    keys = list(keys)
    hot_keys_df = hot_keys(rows, keys)
    if hot_keys_df is None:
        return rows.join(table, keys, how)
    table = materialize(table)
    regular_df, skewed_df = split_by_keys(rows, hot_keys_df)
    hot_lookup_df = F.broadcast(table.join(hot_keys_df, keys, "left_semi"))
    return regular_df.join(table, keys, how).unionByName(
        skewed_df.join(hot_lookup_df, keys, how)
    )


def explode_range(rows: DataFrame, first: Column, last: Column, name: str) -> DataFrame:
    """Repeat each row once per integer from ``first`` to ``last``, inclusive.

    A range of n integers is first split into about sqrt(n) blocks of size sqrt(n), which are distributed across partitions.
    """
    block_size = F.ceil(F.sqrt(last - first + 1))
    ranges_df = rows.filter(first <= last).withColumns(
        {"_last": last.cast("bigint"), "_size": block_size}
    )
    blocks_df = ranges_df.withColumn(
        "_start", F.explode(F.sequence(first.cast("bigint"), "_last", "_size"))
    )
    return (
        blocks_df.repartition(get_parallelism(rows.sparkSession), *blocks_df.columns)
        .withColumn(
            name, F.expr("explode(sequence(_start, least(_start + _size - 1, _last)))")
        )
        .drop("_start", "_size", "_last")
    )
