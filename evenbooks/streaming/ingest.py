"""Load feed files into staging as they arrive, with corrections replacing earlier deliveries.

A sender writes a delivery to ``<inbox>/files/<delivery_id>`` and then writes a JSON receipt
to ``<inbox>/receipts``. The stream reads the receipts, so partially written files are never
read, and empty files are still processed even though they produce no rows.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from evenbooks.functions.amounts import coalesce_zero, sum_amounts
from evenbooks.plans.normalize import normalize_all
from evenbooks.session import run_concurrently, create_local_df
from evenbooks.sources.archive import DeliveryArchive
from evenbooks.sources.feeds import (
    validate_processor_parts,
    parse_feed_name,
    read_feed_parts,
)
from evenbooks.sources.filesystem import FileSystem
from evenbooks.sources.ledgers import LEDGERS, SCTEF, Ledger
from evenbooks.sources.scratch import create_scratch_folder
from evenbooks.sources.store import Store
from evenbooks.sources.text_files import TextPart, parts_of
from evenbooks.streaming.replay import REPLAY_BATCHES
from evenbooks.streaming.running import ANY_FILE_AGE, run_available_now

log = logging.getLogger(__name__)

RECEIPT_SCHEMA = "delivery_id bigint, file_name string, received_at timestamp_ntz"
DELIVERY_LOG_SCHEMA = f"{RECEIPT_SCHEMA}, fault string"
MAX_RECEIPT_FILES_PER_BATCH = 1_000


def ingest_deliveries(inbox: str, checkpoint: str, store: Store) -> DataStreamWriter:
    """Keep staging in sync with the latest accepted delivery per file name, regardless of arrival order.

    A delivery that cannot be loaded is rejected in full and logged without failing the stream.
    """
    FileSystem(store.spark, inbox).make_folder(f"{inbox}/receipts")
    reader = store.spark.readStream.options(
        maxFilesPerTrigger=MAX_RECEIPT_FILES_PER_BATCH, **ANY_FILE_AGE
    )
    receipts = reader.json(f"{inbox}/receipts", RECEIPT_SCHEMA, mode="FAILFAST")
    return receipts.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        _StagingBatchWriter(inbox, store)
    )


def read_delivery_log(store: Store) -> DataFrame:
    """Read all feed deliveries processed so far. ``fault`` holds the rejection reason, if any."""
    folder = f"{store.folder}/deliveries"
    if not FileSystem(store.spark, folder).exists(folder):
        return create_local_df(store.spark, [], DELIVERY_LOG_SCHEMA)
    return store.spark.read.schema(DELIVERY_LOG_SCHEMA).parquet(folder).drop("batch")


def get_latest_accepted_deliveries(store: Store) -> DataFrame:
    """Return the latest accepted delivery id and the ``rejected`` count for each file with an accepted delivery."""
    is_accepted = F.isnull("fault")
    latest_id = F.max(F.when(is_accepted, F.struct("received_at", "delivery_id")))[
        "delivery_id"
    ].alias("delivery_id")
    rejected_count = F.count_distinct(F.when(~is_accepted, F.col("delivery_id"))).alias(
        "rejected"
    )
    return (
        read_delivery_log(store)
        .groupBy("file_name")
        .agg(latest_id, rejected_count)
        .dropna()
    )


@dataclass(frozen=True)
class _StagingBatchWriter:
    """Log a batch's validation results, then rebuild the affected dates from the latest accepted deliveries.

    Staging is derived only from the log and the files, so retrying a batch repairs any partial write.
    """

    inbox: str
    store: Store

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = self.store.spark
        receipts = [
            receipt for receipt in batch.collect() if parse_feed_name(receipt.file_name)
        ]
        affected_dates: dict[Ledger, set[date]] = {}
        for receipt in receipts:
            ledger, day = parse_feed_name(receipt.file_name)
            affected_dates.setdefault(ledger, set()).add(day)
        errors = self._faults(
            [
                receipt
                for receipt in receipts
                if parse_feed_name(receipt.file_name)[0] == SCTEF
            ]
        )
        log_rows = [(*receipt, errors.get(receipt.delivery_id)) for receipt in receipts]
        log_df = create_local_df(spark, log_rows, DELIVERY_LOG_SCHEMA)
        log_df.write.parquet(
            f"{self.store.folder}/deliveries/batch={batch_id}", mode="overwrite"
        )

        file_names = [
            name
            for ledger, dates in affected_dates.items()
            for day in dates
            for name in ledger.file_names(day)
        ]
        latest_ids = dict(
            get_latest_accepted_deliveries(self.store)
            .filter(F.col("file_name").isin(file_names))
            .drop("rejected")
            .collect()
        )
        run_concurrently(
            spark,
            [
                partial(self._restage, ledger, dates, latest_ids)
                for ledger, dates in affected_dates.items()
            ],
        )

    def _faults(self, receipts: Sequence[Row]) -> dict[int, str]:
        """Validate processor deliveries and return the errors by delivery id. Fixed-width files always load."""
        parts_with_ids = [
            (part, delivery_id)
            for delivery_id, name, _ in receipts
            for part in self._parts(SCTEF, [(name, delivery_id)])
        ]
        validated_parts = validate_processor_parts(
            self.store.spark, [part for part, _ in parts_with_ids]
        )
        errors = {}
        for part, (_, delivery_id) in zip(validated_parts, parts_with_ids):
            if part.finding:
                log.warning(
                    "rejected delivery %d of %s: %s",
                    delivery_id,
                    part.file_name,
                    part.finding,
                )
                errors[delivery_id] = part.finding
        return errors

    def _restage(
        self, ledger: Ledger, dates: set[date], latest_ids: dict[str, int]
    ) -> None:
        files = [
            (name, latest_ids[name])
            for day in dates
            for name in ledger.file_names(day)
            if name in latest_ids
        ]
        feed_df = read_feed_parts(self.store.spark, self._parts(ledger, files), ledger)
        self.store.staging[ledger.table].replace(feed_df, dates, clustered=True)

    def _parts(
        self, ledger: Ledger, files: Sequence[tuple[str, int]]
    ) -> list[TextPart]:
        fs = FileSystem(self.store.spark, self.inbox)
        entries = (
            fs.entry(f"{self.inbox}/files/{delivery_id}")._replace(name=name)
            for name, delivery_id in files
        )
        return [
            part
            for entry in entries
            for part in parts_of(fs, entry, ledger.layout.delimited)
        ]


def summarize_staged_files(store: Store) -> DataFrame:
    """Return each accepted file's latest delivery id, staged row count and amount, and rejected delivery count."""
    staged_df = normalize_all(store.staged(), LEDGERS, F.col("file_name"), "amount")
    totals_df = staged_df.groupBy("file_name").agg(
        F.count("*").alias("row_count"), sum_amounts().alias("amount")
    )
    files_df = (
        get_latest_accepted_deliveries(store)
        .join(totals_df, "file_name", "left")
        .fillna(0, ["row_count"])
    )
    return files_df.select(
        "file_name",
        "delivery_id",
        "row_count",
        coalesce_zero("amount").alias("amount"),
        "rejected",
    )


def stream_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archived deliveries into staging in random batches, and return a per-file summary."""
    archive = DeliveryArchive.from_folder(spark, data_dir)
    store = Store.scratch(spark)
    inbox = create_scratch_folder(spark, "inbox")
    archive.write_out(
        archive.files, F.col("delivery_id").cast("string"), f"{inbox}/files"
    )
    job = ingest_deliveries(inbox, f"{inbox}/checkpoint", store)
    receipts = archive.files.select("delivery_id", "file_name", "received_at")
    for batch in receipts.randomSplit([1.0] * REPLAY_BATCHES, seed=0):
        writer = batch.write.option(
            "timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
        )
        writer.json(f"{inbox}/receipts", mode="append")
        run_available_now(spark, job)
    return summarize_staged_files(store)
