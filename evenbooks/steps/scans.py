"""Steps that read files and stored tables without reconciling them: load dry runs and table maintenance."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenbooks.functions.lines import parse_header
from evenbooks.functions.report_names import is_detail_input
from evenbooks.jobs.loading import require_files, restore_ledger_files
from evenbooks.jobs.reconcile import build_reconciled_store
from evenbooks.schema import DATE, DETAIL_SCHEMA
from evenbooks.session import run_concurrently, create_local_df
from evenbooks.sources.archive import DeliveryArchive, restore_report_folder
from evenbooks.sources.feeds import SEPARATOR, map_header_to_columns
from evenbooks.sources.ledgers import (
    BANK_RECORD_LEDGERS,
    CLEARING_LOGS,
    EBRA,
    LEDGERS,
    SCTEF,
    Ledger,
)
from evenbooks.sources.store import Store
from evenbooks.sources.tables import TableFolder, union_all


def _scan_ledgers(
    spark: SparkSession, data_dir: str, ledgers: Sequence[Ledger], *extra_columns: str
) -> DataFrame:
    feeds = restore_ledger_files(spark, data_dir, ledgers)
    return union_all(
        feeds.read(ledger, feeds.dates()).select(
            "file_name", *ledger.schema, *extra_columns
        )
        for ledger in ledgers
    )


def scan_clearing_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the fixed-width clearing log files, including each row's source file name."""
    return _scan_ledgers(spark, data_dir, CLEARING_LOGS)


def scan_bank_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the bank's fixed-width files, including each row's source file name."""
    return _scan_ledgers(spark, data_dir, BANK_RECORD_LEDGERS)


def scan_processor_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the processor's CSV files, including each row's source file name and any error that would fail a load."""
    return _scan_ledgers(spark, data_dir, [SCTEF], "fault")


def scan_dated_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all lines for every complete date, with the business date parsed from the file name."""
    archive = DeliveryArchive.from_folder(spark, data_dir)
    feeds = archive.restore()
    dates = archive.complete_dates()
    require_files(feeds, dates)
    return union_all(
        feeds.read(ledger, dates).select("feed", DATE, "line") for ledger in LEDGERS
    )


def union_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records from each of the two daily cycles, per clearing log and date."""
    source, cycle = (F.split_part("feed", F.lit("_"), F.lit(part)) for part in (1, 2))
    cycle_counts = (
        F.count_if(cycle == name).alias(f"{name.lower()}_rows") for name in ("C1", "C2")
    )
    records_df = _scan_ledgers(spark, data_dir, CLEARING_LOGS, "feed")
    return records_df.groupBy(source.alias("source"), DATE).agg(
        *cycle_counts, F.count("*").alias("row_count")
    )


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each header spelling in the processor's files, the column it maps to, and its delivery and record counts."""
    archive = DeliveryArchive.from_folder(spark, data_dir)
    header = F.col("header_line")
    record_counts_df = archive.records().groupBy("delivery_id").count()
    column_mappings = F.arrays_zip(
        parse_header(header, SEPARATOR).alias("spelling"),
        map_header_to_columns(header).alias("column_name"),
    )
    return (
        archive.deliveries()
        .filter(F.col("feed").isin(*SCTEF.feeds))
        .join(record_counts_df, "delivery_id", "left")
        .select(
            F.coalesce("count", F.lit(0)).alias("records"), F.inline(column_mappings)
        )
        .groupBy("spelling", "column_name")
        .agg(F.count("*").alias("deliveries"), F.sum("records").alias("records"))
    )


def scan_detail_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that consolidation would read from the archived report folder, with their source file names."""
    return (
        restore_report_folder(spark, data_dir).open(is_detail_input).read(DETAIL_SCHEMA)
    )


def scan_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the clearing log of originals partitioned by business date, and read back only the latest partition."""
    store = Store.scratch(spark)
    store.import_staging(TableFolder(spark, data_dir), [EBRA])
    table = store.staging[EBRA.table]
    return table.read(sorted(table.dates())[-1:]).select(*EBRA.schema)


def reset_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate a scratch store, reset it, and return each table's row count before and after."""
    store = build_reconciled_store(spark, data_dir)
    store.import_staging(TableFolder(spark, data_dir))

    def count_rows() -> list[int]:
        return run_concurrently(
            spark, [table.read().count for table in store.tables.values()]
        )

    counts_before = count_rows()
    store.reset()
    table_counts = zip(store.tables, counts_before, count_rows())
    return create_local_df(
        spark, table_counts, "table_name string, rows_before bigint, rows_after bigint"
    )
