"""Date-aware repartitioning, so that output can be written by date without a second shuffle."""

from collections.abc import Mapping, Sequence
from datetime import date
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenbooks.session import create_local_df, tasks_for

TASK_COLUMN = "_task"


def repartition_by_date(
    df: DataFrame,
    date_col: str,
    hash_cols: Sequence[str],
    date_counts: Mapping[date, int],
    row_weight: int = 1,
) -> DataFrame:
    """Repartition into contiguous date ranges and store each row's partition ID in :data:`TASK_COLUMN`.

    Each date gets a share of the partitions proportional to its row count in ``date_counts``, so a large
    date spans many. Within a date, rows are distributed by a hash of ``hash_cols``. Rows with the same date
    and ``hash_cols`` are co-located, and a window whose keys include :data:`TASK_COLUMN` needs no shuffle.
    Partitions are sized assuming that each row uses ``row_weight`` times the memory of a typical row.
    """
    spark = df.sparkSession
    total_rows = max(sum(date_counts.values()), 1)
    num_partitions = tasks_for(spark, total_rows * row_weight)
    dates = sorted(date_counts)
    widths = [num_partitions * date_counts[day] / total_rows for day in dates]
    starts = accumulate(widths, initial=0.0)
    ranges_df = create_local_df(
        spark,
        zip(dates, starts, widths),
        f"{date_col} date, _from double, _width double",
    )
    hash_fraction = F.xxhash64(*hash_cols) / 2.0**64 + 0.5
    partition_id = F.least(
        F.floor(F.col("_from") + hash_fraction * F.col("_width")),
        F.lit(num_partitions - 1),
    ).cast("int")
    assigned_df = (
        df.join(F.broadcast(ranges_df), date_col, "left")
        .withColumn(TASK_COLUMN, partition_id)
        .drop("_from", "_width")
    )
    return assigned_df.repartitionById(num_partitions, TASK_COLUMN)
