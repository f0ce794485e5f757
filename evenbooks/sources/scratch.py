"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``.

What is written here outlives any executor. Each folder is newly made under a random name
and removed when it is released, or else when the application ends.
"""

import tempfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from weakref import WeakKeyDictionary, WeakSet

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenbooks.session import is_local_mode
from evenbooks.sources.filesystem import FileSystem, WorkingFolder

MAX_PINNED_ROWS = 200_000
# For short-lived tables: falling back early from dictionary encoding of ids and accounts halves the write cost.
WORKING_TABLE_OPTIONS = {"parquet.dictionary.page.size": 65_536}

# A thread-local Spark property that child threads inherit, like a job group.
_SCOPE_PROPERTY = "evenbooks.scratchScope"

_working_tables: WeakKeyDictionary[DataFrame, WorkingFolder] = WeakKeyDictionary()
_too_large_to_inline: WeakSet[DataFrame] = WeakSet()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty working folder and return its path."""
    return _create_working_folder(spark, purpose).path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete working folders created in the ``with`` block on exit. Intended for repeated work in a streaming job."""
    spark_context = spark.sparkContext
    scratch_root = _get_scratch_root(spark)
    previous_scope = spark_context.getLocalProperty(_SCOPE_PROPERTY)
    with FileSystem(spark, scratch_root).temporary_folder(
        f"{scratch_root}/evenbooks-scope"
    ) as folder:
        spark_context.setLocalProperty(_SCOPE_PROPERTY, folder)
        try:
            yield
        finally:
            spark_context.setLocalProperty(_SCOPE_PROPERTY, previous_scope)


def materialize(
    rows: DataFrame, path: str | None = None, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``rows`` to a working table and read it back, so iterative or multi-pass plans compute it only once."""
    if path:
        return _write_and_read_back(rows, path, partition_by)
    return _materialize_in_folder(
        _create_working_folder(rows.sparkSession, "table"), rows, partition_by
    )


def materialize_with_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """:func:`materialize` the result of ``build``, then delete the intermediate working tables it created."""
    folder = _create_working_folder(spark, "table")
    with scratch_scope(spark):
        return _materialize_in_folder(folder, build())


def drop_working_tables(*tables: DataFrame) -> None:
    """Delete working tables that are no longer needed. Other DataFrames are ignored."""
    for table in tables:
        if folder := _working_tables.pop(table, None):
            folder.remove()


def inline_or_materialize(rows: DataFrame) -> DataFrame:
    """Evaluate a typically small DataFrame once.

    Return a local relation for up to ``MAX_PINNED_ROWS`` rows, and a working table otherwise.
    """
    if rows.isLocal() or rows in _too_large_to_inline:
        return rows
    is_materialized = rows in _working_tables
    persisted_df = rows if is_materialized else rows.select("*").persist()
    try:
        head = persisted_df.limit(MAX_PINNED_ROWS + 1).toArrow()
        if head.num_rows <= MAX_PINNED_ROWS:
            return rows.sparkSession.createDataFrame(head, rows.schema)
        materialized_df = rows if is_materialized else materialize(persisted_df)
    finally:
        if not is_materialized:
            persisted_df.unpersist()
    _too_large_to_inline.add(materialized_df)
    return materialized_df


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Apply :func:`inline_or_materialize` to one side of a join, and broadcast it if it was inlined.

    Larger inputs use a regular shuffle join, whose skewed partitions Spark splits at runtime.
    """
    evaluated_df = inline_or_materialize(rows)
    return F.broadcast(evaluated_df) if evaluated_df.isLocal() else evaluated_df


def broadcast_by_known_size(df: DataFrame, size: int) -> DataFrame:
    """Broadcast one side of a join, such as a file listing, if its known ``size`` is at most ``MAX_PINNED_ROWS``."""
    return F.broadcast(df) if size <= MAX_PINNED_ROWS else df


def _create_working_folder(spark: SparkSession, purpose: str) -> WorkingFolder:
    if scope := spark.sparkContext.getLocalProperty(_SCOPE_PROPERTY):
        return FileSystem(spark, scope).working_folder(
            f"{scope}/{purpose}", until_exit=False
        )
    scratch_root = _get_scratch_root(spark)
    return FileSystem(spark, scratch_root).working_folder(
        f"{scratch_root}/evenbooks-{purpose}", until_exit=True
    )


def _materialize_in_folder(
    folder: WorkingFolder, rows: DataFrame, partition_by: Sequence[str] = ()
) -> DataFrame:
    materialized_df = _write_and_read_back(rows, f"{folder.path}/rows", partition_by)
    _working_tables[materialized_df] = folder
    return materialized_df


def _write_and_read_back(
    rows: DataFrame, path: str, partition_by: Sequence[str]
) -> DataFrame:
    rows.write.options(**WORKING_TABLE_OPTIONS).partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _get_scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return tempfile.gettempdir()
