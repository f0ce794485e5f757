"""Running totals and previous values within ordered groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from evenbooks.operators.skew import hot_keys, null_safe_join, split_by_keys
from evenbooks.session import get_parallelism, tasks_for
from evenbooks.sources.scratch import materialize


def with_running_values(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    sums: Mapping[str, str] | None = None,
    latest: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add running sums and last non-null values over the preceding rows of each group.

    ``sums`` and ``latest`` map output column names to input columns. A sum excludes the
    current row and is zero for the first row; a latest value is the closest preceding non-null
    value. ``order`` must be unique within a group. The input is scanned more than once,
    so it should be a table rather than an expensive plan.
    """
    sums, latest = sums or {}, latest or {}
    hot_keys_df = hot_keys(df, keys)
    if hot_keys_df is None:
        return _with_running_values_windowed(df, keys, order, sums, latest)
    regular_df, skewed_df = split_by_keys(df, hot_keys_df)
    return _with_running_values_windowed(
        regular_df, keys, order, sums, latest
    ).unionByName(
        with_running_values_skewed(
            range_partition(skewed_df, keys, order), keys, order, sums, latest
        )
    )


def range_partition(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Split ordered groups into evenly sized range partitions, with the partition ID in ``_slice``.

    The result is materialized so that partition boundaries stay stable across reads and retries.
    """
    partitioned_df = df.repartitionByRange(_num_range_partitions(df), *keys, *order)
    return materialize(partitioned_df.withColumn("_slice", F.spark_partition_id()))


def _num_range_partitions(df: DataFrame) -> int:
    return max(get_parallelism(df.sparkSession), tasks_for(df.sparkSession, df.count()))


def with_running_values_skewed(
    partitioned_df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    sums: Mapping[str, str],
    latest: Mapping[str, str],
) -> DataFrame:
    """Compute :func:`with_running_values` for hot keys, given the output of :func:`range_partition`.

    Each partition is computed independently, then combined with the carry-over from earlier
    partitions. There is one carry-over row per partition and hot key in it, so the broadcast
    row count is at most the number of partitions plus the number of hot keys.
    """
    partition_keys = [*keys, "_slice"]
    sort_key = F.struct(*order)
    partition_aggs_df = partitioned_df.groupBy(*partition_keys).agg(
        *(F.sum(source).alias(name) for name, source in sums.items()),
        *(
            F.max_by(source, F.when(F.isnotnull(source), sort_key)).alias(name)
            for name, source in latest.items()
        ),
    )
    carry_sums = {f"_carried_{name}": name for name in sums}
    carry_latest = {f"_carried_{name}": name for name in latest}
    carry_df = _with_running_values_windowed(
        partition_aggs_df, keys, ["_slice"], carry_sums, carry_latest
    ).drop(*sums, *latest)
    repartitioned_df = partitioned_df.repartitionById(
        _num_range_partitions(partitioned_df), "_slice"
    )
    local_values_df = _with_running_values_windowed(
        repartitioned_df, partition_keys, order, sums, latest
    )
    return (
        null_safe_join(local_values_df, F.broadcast(carry_df), partition_keys)
        .withColumns(
            {
                name: F.col(name) + F.col(carry_col)
                for carry_col, name in carry_sums.items()
            }
        )
        .withColumns(
            {
                name: F.coalesce(name, carry_col)
                for carry_col, name in carry_latest.items()
            }
        )
        .drop("_slice", *carry_sums, *carry_latest)
    )


def _with_running_values_windowed(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    sums: Mapping[str, str],
    latest: Mapping[str, str],
) -> DataFrame:
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return df.select(
        "*",
        *(
            F.coalesce(F.sum(source).over(preceding_window), F.lit(0)).alias(name)
            for name, source in sums.items()
        ),
        *(
            F.last(source, ignorenulls=True).over(preceding_window).alias(name)
            for name, source in latest.items()
        ),
    )
