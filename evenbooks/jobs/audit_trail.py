"""Audit trail views: normalized records, their occurrence numbers and outcomes, and matched pairs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenbooks.functions.times import minutes_between, seconds_between
from evenbooks.operators.matching import has_outcome, is_side
from evenbooks.plans.flows import STANDARD_FLOWS
from evenbooks.plans.normalize import PARTY_FIELDS, normalize, normalize_all
from evenbooks.plans.reconciliation import Reconciliation, partner
from evenbooks.plans.routing import first_flow_in_scope, group_routes_by_ledger
from evenbooks.schema import DATE, FLOW, MATCH_KEY, PRIMARY, REVERSAL, REVERSED
from evenbooks.sources.ledgers import BANK_RECORD_LEDGERS, CLEARING_LOGS, SCTEF
from evenbooks.sources.tables import TableFolder

TIME_COLUMNS = ("transaction_date", "transaction_time", "event_time")


def normalize_clearing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize all originals and reversals to the standard transaction schema."""
    columns = (
        "source",
        DATE,
        "id",
        "short_id",
        "amount",
        "bin",
        *PARTY_FIELDS,
        *TIME_COLUMNS,
    )
    return normalize_all(TableFolder(spark, data_dir), CLEARING_LOGS, *columns)


def normalize_processor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize processor rows to the standard transaction schema, deriving the flow from the processing code."""
    flow = first_flow_in_scope(group_routes_by_ledger(STANDARD_FLOWS)[SCTEF]).alias(
        FLOW
    )
    staged = TableFolder(spark, data_dir)[SCTEF.table]
    return normalize(
        staged,
        SCTEF,
        flow,
        DATE,
        "id",
        "short_id",
        "amount",
        "origin_account",
        *TIME_COLUMNS,
    )


def normalize_bank_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize incoming and internal payment records to the standard transaction schema."""
    columns = ("source", DATE, "id", "amount", "origin_rut", *TIME_COLUMNS)
    return normalize_all(TableFolder(spark, data_dir), BANK_RECORD_LEDGERS, *columns)


def classify_flow_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every in-scope record with its flow, side, occurrence number and outcome."""
    return Reconciliation.from_folder(spark, data_dir).rows(
        *PARTY_FIELDS, "event_time", "other_bank", "response_code"
    )


def build_netted_originals(reconciliation: Reconciliation) -> DataFrame:
    """Return the originals of flows that have reversals, with the reversal time for those that were cancelled."""
    reversible_recon = reconciliation.only(lambda flow: flow.reversal is not None)
    reversal_cols = {
        "cancelled": has_outcome(REVERSED),
        "reversal_time": partner(REVERSAL, "event_time"),
    }
    return (
        reversible_recon.rows(
            "origin_account",
            "event_time",
            sides=(PRIMARY, REVERSAL),
            extend=reversal_cols,
        )
        .filter(is_side(PRIMARY))
        .withColumn(
            "minutes_to_reversal",
            minutes_between(F.col("event_time"), F.col("reversal_time")),
        )
        .drop("side", "outcome")
    )


def net_reversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net originals against reversals one-to-one, flagging the cancelled originals."""
    return build_netted_originals(Reconciliation.from_folder(spark, data_dir))


def build_match_evidence(reconciliation: Reconciliation) -> DataFrame:
    """Return each matched pair with the payer and event time from both ledgers, and the delay between them."""
    aliases = {"origin_account": "account", "origin_rut": "rut", "event_time": "time"}
    sides = ("primary", "counterpart")
    return reconciliation.pairs(*aliases).select(
        *MATCH_KEY,
        "rn",
        *(
            F.col(f"{side}_{field}").alias(f"{side}_{name}")
            for field, name in aliases.items()
            for side in sides
        ),
        seconds_between(
            F.col("primary_event_time"), F.col("counterpart_event_time")
        ).alias("delay_seconds"),
    )


def matched_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the fields from both ledgers side by side for every match."""
    return build_match_evidence(Reconciliation.from_folder(spark, data_dir))


def recon_resequenced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detail with unreversed originals renumbered, so a reversed and retried transfer matches its posting."""
    return Reconciliation(TableFolder(spark, data_dir), resequence=True).detail()
