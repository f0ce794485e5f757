"""Replay historical data through a streaming job, for backfills or testing."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from evenbooks.schema import DATE
from evenbooks.session import run_concurrently, configured
from evenbooks.sources.filesystem import FileSystem
from evenbooks.sources.ledgers import Ledger
from evenbooks.sources.scratch import WORKING_TABLE_OPTIONS, create_scratch_folder
from evenbooks.sources.tables import Tables, union_all
from evenbooks.streaming.running import run_available_now, read_staging_streams

REPLAY_BATCHES = 3
MAX_DAYS_LATE = 10


def replay_staging(
    staging: Tables,
    ledgers: Sequence[Ledger],
    job: Callable[[Tables, str], DataStreamWriter],
    num_batches: int = REPLAY_BATCHES,
) -> None:
    """Replay the given ledgers' staging tables through ``job(streams, checkpoint)``, restarting it for each batch.

    Simulates late-arriving data: most rows arrive on their business date and a few arrive
    days later, so a single date spans several batches.
    """
    tables = {ledger.table: staging[ledger.table] for ledger in ledgers}
    dates_df = union_all(df.select(DATE) for df in tables.values())
    spark = dates_df.sparkSession
    folder = create_scratch_folder(spark, "replay")
    min_date, max_date = map(F.lit, dates_df.agg(F.min(DATE), F.max(DATE)).first())

    def write_pending_batches(name: str, df: DataFrame) -> None:
        days_late = MAX_DAYS_LATE * F.pow(F.xxhash64(*df.columns) / 2.0**63, 8)
        batch_id = F.floor(
            (F.datediff(DATE, min_date) + days_late)
            * num_batches
            / (F.datediff(max_date, min_date) + 1)
        )
        batched_df = df.withColumn("batch", F.least(batch_id, F.lit(num_batches - 1)))
        batched_df.write.options(**WORKING_TABLE_OPTIONS).parquet(
            f"{folder}/held/{name}", partitionBy="batch"
        )

    # Allow one open file writer per batch so that tasks need not buffer and sort their rows by batch.
    with configured(
        spark, {"spark.sql.maxConcurrentOutputFileWriters": str(num_batches + 1)}
    ):
        run_concurrently(
            spark,
            [partial(write_pending_batches, name, df) for name, df in tables.items()],
        )
    writer = job(
        read_staging_streams(spark, f"{folder}/inbox", ledgers), f"{folder}/checkpoint"
    )
    fs = FileSystem(spark, folder)
    for batch_id in range(num_batches):
        for name in tables:
            if fs.exists(pending_path := f"{folder}/held/{name}/batch={batch_id}"):
                fs.publish(pending_path, f"{folder}/inbox/{name}/{batch_id}")
        run_available_now(spark, writer)
