"""Helpers for processing Spark partitions in Python as Arrow batches of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager
from itertools import groupby, pairwise
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from evenbooks.llm.arrays import sizes_to_offsets, find_run_offsets
from evenbooks.operators.per_group import register_pickle_by_value
from evenbooks.session import SHUFFLE_CLEANUP_SETTINGS, configured, get_parallelism

T = TypeVar("T")
Batches = Iterator[pa.RecordBatch]
# The columns of one output batch, in output schema order.
Columns = Sequence[pa.Array | np.ndarray | list]

BLOCK_BYTES = 1 << 20
# Per-row overhead added to the text size, so that a block of empty texts is also bounded.
ROW_BYTES = 256
# A smaller input in only a few files would leave most cores idle, and is cheap to repartition.
SMALL_INPUT_BYTES = 64 << 20
# With more groups than this, each task processes several groups sequentially.
MAX_TASKS = 100_000
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


def low_memory_conf(spark: SparkSession) -> AbstractContextManager:
    """Temporarily enable shuffle cleanup and small Arrow batches, since the JVM and Python both hold each batch."""
    return configured(spark, SMALL_BATCH_CONF | SHUFFLE_CLEANUP_SETTINGS)


def use_small_batches(spark: SparkSession) -> None:
    """Enable small Arrow batches for the rest of the session, for a lazy plan that the caller will run later."""
    for name, value in SMALL_BATCH_CONF.items():
        spark.conf.set(name, value)


def sanitize_text(column: Column | str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    column = F.col(column) if isinstance(column, str) else column
    return F.make_valid_utf8(F.coalesce(column.cast("string"), F.lit("")))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and the text from :func:`sanitize_text`, repartitioning small inputs to use all cores."""
    df = docs.select(F.col("doc_id").cast("bigint"), sanitize_text().alias("text"))
    num_cores = docs.sparkSession.sparkContext.defaultParallelism
    estimated_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    should_repartition = (
        BLOCK_BYTES < estimated_bytes < SMALL_INPUT_BYTES
        and len(df.inputFiles()) < num_cores
    )
    return df.repartition(num_cores) if should_repartition else df


def iter_block_bounds(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split ``sizes`` into (start, end) ranges whose totals exceed ``limit`` by less than their last item."""
    return pairwise(find_run_offsets(sizes_to_offsets(sizes)[:-1] // limit).tolist())


def _text_blocks(texts: pa.Array, limit: int) -> Iterator[tuple[int, int]]:
    return iter_block_bounds(pc.binary_length(texts).to_numpy() + ROW_BYTES, limit)


def map_batches(
    rows: DataFrame, work: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Run ``work`` on each partition's Arrow batches."""
    register_pickle_by_value()
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def to_arrow_array(
        column: pa.Array | np.ndarray | list, arrow_type: pa.DataType
    ) -> pa.Array:
        return (
            column.cast(arrow_type)
            if isinstance(column, pa.Array)
            else pa.array(column, arrow_type)
        )

    def process_partition(batches: Batches) -> Batches:
        for columns in work(batches):
            yield pa.record_batch(
                list(map(to_arrow_array, columns, arrow_schema.types)),
                schema=arrow_schema,
            )
        pa.default_memory_pool().release_unused()

    return rows.mapInArrow(process_partition, spark_schema)


def map_texts(
    docs: DataFrame,
    work: Callable[[pa.RecordBatch], Columns],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Run ``work`` on blocks of rows that hold about ``block_bytes`` of ``text``. Texts are never split."""

    def process_blocks(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            yield from map(work, text_blocks(batch, block_bytes))

    return map_batches(docs, process_blocks, schema)


def text_blocks(batch: pa.RecordBatch, block_bytes: int = BLOCK_BYTES) -> Batches:
    """Split a batch into blocks of rows that hold about ``block_bytes`` of ``text``."""
    return (batch[start:end] for start, end in _text_blocks(batch["text"], block_bytes))


def apply_text_udf(
    work: Callable[[pa.Array], pa.Array], result_ddl: str, text: Column | str
) -> Column:
    """Apply ``work`` as an Arrow UDF to blocks of sanitized texts. Texts are never split."""
    register_pickle_by_value()
    result_type = DataType.fromDDL(result_ddl)
    arrow_type = to_arrow_type(result_type)

    def apply(texts: pa.Array) -> pa.Array:
        chunks = [
            work(texts[start:end]).cast(arrow_type)
            for start, end in _text_blocks(texts, BLOCK_BYTES)
        ]
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    return F.arrow_udf(apply, result_type)(sanitize_text(text))


def map_groups(
    rows: DataFrame,
    key: str,
    work: Callable[[int, Batches], Iterable[Columns]],
    schema: str,
    order: Sequence[str] = (),
    tasks: int | None = None,
) -> DataFrame:
    """Shuffle rows by an integer ``key``, and stream each key's rows through ``work`` in the given order.

    Keys are assigned to partitions modulo the task count, so consecutive keys from zero are spread evenly.
    """
    tasks = min(tasks or get_parallelism(rows.sparkSession), MAX_TASKS)

    def process_groups(batches: Batches) -> Iterator[Columns]:
        chunks = (
            batch[start:end]
            for batch in batches
            for start, end in pairwise(find_run_offsets(batch[key].to_numpy()).tolist())
        )
        for key_value, group in groupby(chunks, lambda chunk: chunk[key][0].as_py()):
            yield from work(key_value, group)

    partitioned_df = rows.repartitionById(tasks, F.pmod(key, F.lit(tasks)).cast("int"))
    return map_batches(
        partitioned_df.sortWithinPartitions(key, *order), process_groups, schema
    )


def whole(batches: Batches) -> pa.RecordBatch:
    """Concatenate a group's batches into one. The caller must ensure that the group fits in memory."""
    return pa.concat_batches(list(batches))


class WorkerSingleton(Generic[T]):
    """An object that each Python worker builds once from broadcast bytes and caches across tasks."""

    def __init__(self, spark: SparkSession, source: bytes, build: Callable[[bytes], T]):
        self._shared = spark.sparkContext.broadcast({"source": source})
        self._build = build

    def get(self) -> T:
        state = self._shared.value
        if "built" not in state:
            state["built"] = self._build(state["source"])
        return state["built"]
