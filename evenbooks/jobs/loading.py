"""Load feed files into the staging tables, overwriting whole business date partitions."""

import logging
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenbooks.errors import MissingFeedError, UnloadableFeedError
from evenbooks.functions.amounts import coalesce_zero, sum_amounts
from evenbooks.plans.normalize import normalize
from evenbooks.schema import DATE
from evenbooks.session import run_concurrently, create_local_df
from evenbooks.sources.archive import DeliveryArchive
from evenbooks.sources.feeds import (
    FeedFolder,
    validate_processor_parts,
    parse_feed_name,
    read_feed_parts,
)
from evenbooks.sources.ledgers import (
    BANK_RECORD_LEDGERS,
    CLEARING_LOGS,
    LEDGERS,
    SCTEF,
    Ledger,
)
from evenbooks.sources.store import Store
from evenbooks.sources.tables import TableFolder, Tables, union_ledgers

log = logging.getLogger(__name__)


def stage_files(
    store: Store,
    feeds: FeedFolder,
    dates: Sequence[date],
    ledgers: Sequence[Ledger] = LEDGERS,
) -> dict[str, int]:
    """Overwrite the staging partitions for ``dates`` with the available files and return row counts per table.

    An unloadable file fails the load before any table is modified.
    """
    parts = {ledger: feeds.parts(ledger, dates) for ledger in ledgers}
    if SCTEF in parts:
        parts[SCTEF] = validate_processor_parts(store.spark, parts[SCTEF])
        if errors := {
            part.file_name: part.finding for part in parts[SCTEF] if part.finding
        }:
            raise UnloadableFeedError(errors)

    def stage_ledger(ledger: Ledger) -> int:
        df = read_feed_parts(store.spark, parts[ledger], ledger)
        return store.staging[ledger.table].replace(df, dates, clustered=True)

    counts = run_concurrently(
        store.spark, [partial(stage_ledger, ledger) for ledger in ledgers]
    )
    counts_by_table = {ledger.table: count for ledger, count in zip(ledgers, counts)}
    log.info("staged %d dates: %s", len(dates), counts_by_table)
    return counts_by_table


def require_files(feeds: FeedFolder, dates: Sequence[date]) -> None:
    """Raise ``MissingFeedError``, listing the missing files, unless every date has all seven feed files."""
    if missing := feeds.missing(dates):
        raise MissingFeedError(missing)


def load_dates(
    store: Store, feeds: FeedFolder, dates: Sequence[date]
) -> dict[str, int]:
    """Load dates into all five staging tables. Every file must exist, but may be empty."""
    require_files(feeds, dates)
    return stage_files(store, feeds, dates)


def load_complete_dates(store: Store, feeds: FeedFolder) -> list[date]:
    """Load every date that has all its files and return those dates. Incomplete dates are logged and skipped."""
    complete_dates = []
    for day in feeds.dates():
        if missing := feeds.missing([day]):
            log.warning(
                "%s is incomplete and was not loaded; it lacks %s",
                day,
                ", ".join(missing),
            )
        else:
            complete_dates.append(day)
    stage_files(store, feeds, complete_dates)
    return complete_dates


def compute_staging_control_totals(staging: Tables) -> DataFrame:
    """Compute control totals per staging table and date, for comparison with the totals that senders report."""

    def select_control_columns(df: DataFrame, ledger: Ledger) -> DataFrame:
        null_count = F.expr(
            " + ".join(f"int({field} IS NULL)" for field in ledger.layout.fields)
        )
        return normalize(
            df, ledger, "table_name", DATE, "trace", "amount", null_count.alias("nulls")
        )

    return (
        union_ledgers(staging, select_control_columns)
        .groupBy("table_name", DATE)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("trace").alias("distinct_ids"),
            F.sum("nulls").alias("null_fields"),
            sum_amounts().alias("amount"),
        )
    )


def load_and_audit_files(store: Store, feeds: FeedFolder) -> DataFrame:
    """Load every complete date and return an audit row for each file in a sender's folder, so none is overlooked.

    ``file_state`` is ``stray``, ``misfiled``, ``incomplete_date`` or ``loaded``. ``row_count`` and
    ``amount`` total the rows staged from the file, and are null unless it was loaded.
    """
    staging = store.staged(load_complete_dates(store, feeds))

    def classify_file(sender: str, file_name: str) -> str:
        if not (parsed := parse_feed_name(file_name)):
            return "stray"
        if parsed[0].sender != sender:
            return "misfiled"
        return "incomplete_date" if feeds.missing([parsed[1]]) else "loaded"

    file_rows = [
        (sender, e.name, classify_file(sender, e.name))
        for sender, entries in feeds.listings.items()
        for e in entries
    ]
    files_df = create_local_df(
        feeds.spark, file_rows, "sender string, file_name string, file_state string"
    )
    staged_df = union_ledgers(
        staging, lambda df, ledger: normalize(df, ledger, F.col("file_name"), "amount")
    )
    file_totals = staged_df.groupBy("file_name").agg(
        F.count("*").alias("row_count"), sum_amounts().alias("amount")
    )
    is_loaded = F.col("file_state") == "loaded"
    return files_df.join(file_totals, "file_name", "left").select(
        *files_df.columns,
        F.when(is_loaded, F.coalesce("row_count", F.lit(0))).alias("row_count"),
        F.when(is_loaded, coalesce_zero("amount")).alias("amount"),
    )


def restore_history(
    spark: SparkSession, data_dir: str, condition: str = "is_current"
) -> tuple[Store, FeedFolder]:
    """Return a scratch store with the staging tables of ``data_dir``, and a folder of the matching deliveries."""
    tables = TableFolder(spark, data_dir)
    store = Store.scratch(spark)
    restore_feeds = partial(DeliveryArchive(tables).restore, condition)
    _, feeds = run_concurrently(
        spark, [partial(store.import_staging, tables), restore_feeds]
    )
    return store, feeds


def restore_ledger_files(
    spark: SparkSession, data_dir: str, ledgers: Sequence[Ledger]
) -> FeedFolder:
    """Restore the current deliveries of the given ledgers as files in a scratch folder."""
    is_ledger_feed = F.col("feed").isin(
        [feed for ledger in ledgers for feed in ledger.feeds]
    )
    return DeliveryArchive.from_folder(spark, data_dir).restore(
        F.col("is_current") & is_ledger_feed
    )


def with_source(rows: DataFrame, ledger: Ledger) -> DataFrame:
    """Select the ledger's staging columns, preceded by a ``source`` column with its label."""
    return rows.select(F.lit(ledger.label).alias("source"), *ledger.schema)


def _load_ledgers(
    spark: SparkSession, data_dir: str, ledgers: Sequence[Ledger]
) -> DataFrame:
    store = Store.scratch(spark)
    feeds = restore_ledger_files(spark, data_dir, ledgers)
    stage_files(store, feeds, feeds.dates(), ledgers)
    staging = {ledger.table: store.staging[ledger.table].read() for ledger in ledgers}
    return union_ledgers(staging, with_source, ledgers)


def load_clearing_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage both daily cycles of the central bank's fixed-width logs, and return the staged rows."""
    return _load_ledgers(spark, data_dir, CLEARING_LOGS)


def load_bank_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the bank's fixed-width records of incoming and internal payments, and return the staged rows."""
    return _load_ledgers(spark, data_dir, BANK_RECORD_LEDGERS)


def load_processor_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the processor's extracts, mapping columns by each file's own header, and return the staged rows."""
    return _load_ledgers(spark, data_dir, [SCTEF]).drop("source")


def load_staging_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every complete date on top of the staged history, and return the staging tables' control totals."""
    store, feeds = restore_history(spark, data_dir)
    load_complete_dates(store, feeds)
    return compute_staging_control_totals(store.staged())
