"""SparkSession creation and session-level utilities."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

MAX_CONCURRENT_JOBS = 8
ROWS_PER_TASK = 2_000_000
LISTING_THRESHOLD_SETTING = "spark.sql.sources.parallelPartitionDiscovery.threshold"

# Reduce plan construction and codegen overhead, since a run consists of many short jobs with wide expressions.
SESSION_DEFAULTS = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}
# Delete shuffle files as soon as an action finishes instead of waiting for garbage collection.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Without arguments, the master and cluster config come from ``spark-submit``."""
    builder = SparkSession.builder.appName("evenbooks").config(
        map=SESSION_DEFAULTS | (settings or {})
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if is_local_mode(spark) and spark.conf.get(LISTING_THRESHOLD_SETTING, None) is None:
        # In local mode, listing a few hundred folders on the driver is faster than launching a listing job.
        spark.conf.set(LISTING_THRESHOLD_SETTING, "2000")
    return spark


def is_local_mode(spark: SparkSession) -> bool:
    """Return True if Spark is running in local mode, with all tasks in one process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override session settings. Overrides are visible to other threads, so they must not affect results."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items() - settings.items():
            spark.conf.set(name, value)


def clone_session(spark: SparkSession, settings: dict[str, str]) -> SparkSession:
    """Clone the session with config overrides that are isolated from other threads."""
    return SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession(), settings
    )


def get_parallelism(spark: SparkSession) -> int:
    """Return the task count for explicit repartitioning: the larger of the core count and the shuffle partitions."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions", "1")),
        spark.sparkContext.defaultParallelism,
    )


def tasks_for(spark: SparkSession, row_count: int) -> int:
    """Return the task count for ``row_count`` rows: a multiple of the core count, sized so each task fits in memory."""
    cores = spark.sparkContext.defaultParallelism
    return cores * max(1, math.ceil(row_count / (cores * ROWS_PER_TASK)))


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a small list of tuples via Arrow, so reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order.

    Waits for all actions to finish before raising the first failure, so no writes are still
    in progress when the caller handles it.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
