"""Individual field transformations, each showing the raw value alongside the result."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenbooks.functions import report_names as names
from evenbooks.functions.times import explode_date_range
from evenbooks.plans.normalize import normalize, normalize_all
from evenbooks.plans.reconciliation import Reconciliation
from evenbooks.schema import DATE, FLOW
from evenbooks.sources.ledgers import CLEARING_LOGS, LEDGERS, SCTEF, Ledger
from evenbooks.sources.tables import TableFolder, union_ledgers


def strip_zeros(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip leading zeros from the ids in every ledger."""
    return normalize_all(TableFolder(spark, data_dir), LEDGERS, "source", "trace", "id")


def derive_short_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the serial numbers used to match traces to the bank's own records."""
    return normalize_all(
        TableFolder(spark, data_dir),
        (*CLEARING_LOGS, SCTEF),
        "source",
        "trace",
        "short_id",
    )


def cast_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast every ledger's amounts to numbers, flagging malformed values that would fail a strict run if in scope."""

    def select_amounts(df: DataFrame, ledger: Ledger) -> DataFrame:
        amount_text = F.col(ledger.layout.amount_field).alias("amount_text")
        return normalize(df, ledger, "source", amount_text, "amount", "malformed")

    return union_ledgers(TableFolder(spark, data_dir), select_amounts)


def extract_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the BIN from each clearing record's destination account."""
    return normalize_all(
        TableFolder(spark, data_dir),
        CLEARING_LOGS,
        "source",
        F.col("destination_account"),
        "bin",
    )


def split_compact_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the clearing logs' timestamps into date and time strings."""
    columns = ("source", F.col("txn_timestamp"), "transaction_date", "transaction_time")
    return normalize_all(TableFolder(spark, data_dir), CLEARING_LOGS, *columns)


def split_dayfirst_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the processor's day-first posting timestamps into date and time strings."""
    staged_df = TableFolder(spark, data_dir)[SCTEF.table]
    return normalize(
        staged_df, SCTEF, F.col("purge_date"), "transaction_date", "transaction_time"
    )


def format_tax_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the clearing logs' tax ids to the standard format."""
    raw_columns = (
        F.col(name).alias(f"raw_{name}") for name in ("origin_rut", "destination_rut")
    )
    return normalize_all(
        TableFolder(spark, data_dir),
        CLEARING_LOGS,
        "source",
        *raw_columns,
        "origin_rut",
        "destination_rut",
    )


def report_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily report names for every flow and date that has records."""
    flow_dates_df = (
        Reconciliation.from_folder(spark, data_dir)
        .records()
        .select(FLOW, DATE)
        .distinct()
    )
    kinds = (names.DETAIL, names.SUMMARY)
    return flow_dates_df.withColumns(
        {f"{kind.lower()}_report": names.report_name(kind) for kind in kinds}
    )


def report_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archived report with the month parsed from its file name and its line count."""
    tables = TableFolder(spark, data_dir)
    line_counts_df = (
        tables["report_lines"]
        .groupBy("report_id")
        .agg(F.count("*").alias("line_count"))
    )
    files_df = (
        tables["report_files"]
        .join(line_counts_df, "report_id", "left")
        .fillna(0, ["line_count"])
    )
    return files_df.select(
        "file_name", names.report_month("file_name").alias("report_month"), "line_count"
    )


def business_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate every calendar date from the first staged date to the last."""
    staged_df = normalize_all(TableFolder(spark, data_dir), LEDGERS, DATE)
    date_range_df = staged_df.agg(F.min(DATE).alias("first"), F.max(DATE).alias("last"))
    return date_range_df.select(
        explode_date_range(F.col("first"), F.col("last")).alias(DATE)
    )
