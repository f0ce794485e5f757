"""The rules that route records to flows, each applied individually to the raw rows."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenbooks.jobs.loading import with_source
from evenbooks.plans.flows import (
    DEFAULT_BANK,
    PAYMENT_PRODUCT,
    STANDARD_FLOWS,
    TRANSFER_PRODUCT,
    approved_messages,
    sql_in_predicate,
)
from evenbooks.plans.routing import (
    first_flow_in_scope,
    group_routes_by_ledger,
    with_scope_columns,
)
from evenbooks.plans.screening import ScreenedTraces
from evenbooks.schema import FLOW
from evenbooks.sources.ledgers import CLEARING_LOGS, EBRA, SCTEF, Ledger
from evenbooks.sources.tables import TableFolder, union_ledgers


def _filter_clearing_rows(
    spark: SparkSession,
    data_dir: str,
    scope: Callable[[Ledger], str] = lambda _: "true",
) -> DataFrame:
    def filter_in_scope(df: DataFrame, ledger: Ledger) -> DataFrame:
        return with_source(df.filter(scope(ledger)), ledger)

    return union_ledgers(TableFolder(spark, data_dir), filter_in_scope, CLEARING_LOGS)


def filter_approved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the originals and reversals approved by the central bank."""
    return _filter_clearing_rows(spark, data_dir, approved_messages)


def filter_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incoming and outgoing clearing records. Records without a destination bank are neither and are dropped."""
    direction = F.when(F.expr(DEFAULT_BANK.incoming), "incoming").when(
        F.expr(DEFAULT_BANK.outgoing), "outgoing"
    )
    return (
        _filter_clearing_rows(spark, data_dir)
        .withColumn("direction", direction)
        .dropna(subset="direction")
    )


def filter_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clearing records that are transfers or payments."""
    return _filter_clearing_rows(spark, data_dir).filter(
        sql_in_predicate("reference", (TRANSFER_PRODUCT, PAYMENT_PRODUCT))
    )


def filter_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clearing records with a BIN, flagging payment BINs. A null BIN is neither payment nor non-payment."""
    with_bin_df = with_scope_columns(_filter_clearing_rows(spark, data_dir), EBRA)
    return with_bin_df.withColumn(
        "to_payment_bin", F.expr(DEFAULT_BANK.to_payment_bin)
    ).dropna(subset="bin")


def route_proc_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each processor row a flow by its processing code, dropping rows that match no flow."""
    flow = first_flow_in_scope(group_routes_by_ledger(STANDARD_FLOWS)[SCTEF])
    return (
        TableFolder(spark, data_dir)[SCTEF.table]
        .withColumn(FLOW, flow)
        .dropna(subset=FLOW)
    )


def exclude_test_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return outgoing clearing records, excluding any trace ever used by the test originator."""
    outgoing_df = _filter_clearing_rows(spark, data_dir).filter(DEFAULT_BANK.outgoing)
    screened_traces = ScreenedTraces.find(
        TableFolder(spark, data_dir)[EBRA.table], DEFAULT_BANK.screen
    )
    return (
        screened_traces.flag(outgoing_df)
        .filter("NOT is_test")
        .select(*outgoing_df.columns)
    )
