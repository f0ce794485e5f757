"""Shared sources, sinks and startup helpers for the streaming jobs.

A job is a function that returns a ``DataStreamWriter``. On restart, it resumes from its
checkpoint with the batch that was in progress. Every sink here is idempotent, so an
interruption neither loses nor duplicates data.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from threading import Lock
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from evenbooks.operators.per_group import register_pickle_by_value
from evenbooks.schema import to_ddl
from evenbooks.session import get_parallelism
from evenbooks.sources.filesystem import FileSystem
from evenbooks.sources.ledgers import LEDGERS, Ledger
from evenbooks.sources.scratch import materialize
from evenbooks.sources.store import DatePartitionedTable

# Without a watermark, state grows with history, so store it on disk in RocksDB.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# By default, Spark ignores files more than a week older than the newest file.
ANY_FILE_AGE = {"maxFileAge": "36500d"}
# Per-table limit on micro-batch size when processing a backlog.
MAX_BYTES_PER_BATCH = 32 << 30

_query_start_lock = Lock()


def read_staging_streams(
    spark: SparkSession, inbox: str, ledgers: Iterable[Ledger] = LEDGERS
) -> dict[str, DataFrame]:
    """Return a stream per staging table, reading Parquet files recursively from ``<inbox>/<table>``."""
    streams = {}
    for ledger in ledgers:
        folder = f"{inbox}/{ledger.table}"
        FileSystem(spark, folder).make_folder(folder)
        reader = spark.readStream.schema(to_ddl(ledger.schema)).options(
            recursiveFileLookup=True, **ANY_FILE_AGE
        )
        streams[ledger.table] = reader.option(
            "maxBytesPerTrigger", MAX_BYTES_PER_BATCH
        ).parquet(folder)
    return streams


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Remove duplicate rows from a stream.

    ``dropDuplicates`` shuffles every copy of a row to one task, so each task first deduplicates
    within its own Arrow batches to reduce skew.
    """
    register_pickle_by_value()
    return stream.mapInArrow(
        _deduplicate_within_batches, stream.schema
    ).dropDuplicates()


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from pa.table(batch).group_by(
            batch.column_names, use_threads=False
        ).aggregate([]).to_batches()


def start(
    spark: SparkSession, job: DataStreamWriter, **trigger_options: Any
) -> StreamingQuery:
    """Start a job with :data:`STATE_DEFAULTS` and one state store per core, unless overridden in the session config."""
    with _query_start_lock:
        defaults = {
            **STATE_DEFAULTS,
            "spark.sql.shuffle.partitions": str(get_parallelism(spark)),
        }
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        try:
            return job.trigger(**trigger_options).start()
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def run_available_now(spark: SparkSession, job: DataStreamWriter) -> None:
    """Process all data that has arrived since the job last ran, then stop."""
    start(spark, job, availableNow=True).awaitTermination()


@dataclass(frozen=True)
class UpsertSink:
    """A sink that upserts a streaming aggregation into a table, rewriting only the changed date partitions.

    Rows are identified by ``keys``, which must be non-null and determine the table's date column.
    An updated row that no longer satisfies ``keep`` is deleted.
    """

    table: DatePartitionedTable
    keys: Sequence[str]
    checkpoint: str
    keep: Column | str = "true"

    def of(self, aggregated_df: DataFrame) -> DataStreamWriter:
        """Return a job that writes an aggregation to this sink in update mode."""
        writer = aggregated_df.writeStream.outputMode("update")
        return writer.option("checkpointLocation", self.checkpoint).foreachBatch(self)

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch. Merged partitions are saved first, so a retry can complete a partial overwrite."""
        spark, table = self.table.spark, self.table
        fs = FileSystem(spark, self.checkpoint)
        attempt_paths = (
            e.path
            for e in fs.entries(f"{self.checkpoint}/merged")
            if e.name.startswith(f"{batch_id}-")
        )
        saved_path = next(
            (path for path in attempt_paths if fs.exists(f"{path}/complete")), None
        )
        with fs.recovery_folder(f"{self.checkpoint}/merged/{batch_id}") as folder:
            updates_df = materialize(batch_df, f"{folder}/changes")
            dates = [day for (day,) in updates_df.select(table.by).distinct().collect()]
            if saved_path is None:
                unchanged_df = table.read(dates).join(
                    updates_df, list(self.keys), "left_anti"
                )
                materialize(
                    unchanged_df.unionByName(updates_df.filter(self.keep)),
                    f"{folder}/rows",
                )
                fs.write_empty(f"{folder}/complete")
            table.replace(
                spark.read.schema(to_ddl(table.schema)).parquet(
                    f"{saved_path or folder}/rows"
                ),
                dates,
            )
