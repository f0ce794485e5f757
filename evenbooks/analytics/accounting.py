"""Balances and positions that tie reconciliation results to the accounting records."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from evenbooks.functions.amounts import to_money, coalesce_zero, sum_amounts
from evenbooks.functions.times import (
    explode_date_range,
    to_year_month,
    parse_compact_date,
)
from evenbooks.operators.matching import has_outcome, is_approved
from evenbooks.plans.flows import APPROVED_RESPONSE, CLEARING_FLOWS, OUTGOING_EFT
from evenbooks.plans.normalize import normalize_all
from evenbooks.plans.reconciliation import Reconciliation
from evenbooks.plans.results import compute_stage_totals
from evenbooks.schema import BREAK, DATE, FLOW
from evenbooks.sources.ledgers import BANK_RECORD_LEDGERS
from evenbooks.sources.scratch import inline_or_materialize
from evenbooks.sources.tables import TableFolder, Tables

# Maps each column of the bridge between the two ledger totals to the stage that supplies its amount.
BRIDGE_AMOUNT_SOURCES = {
    "primary_amount": "originals",
    "reversed_amount": "cancelled",
    "primary_break_amount": "primary_breaks",
    "matched_amount": "matched",
    "counterpart_break_amount": "counterpart_breaks",
    "counterpart_amount": "postings",
    "orphan_amount": "orphans",
}


def _bridge_amounts(*names: str) -> list[Column]:
    return [
        coalesce_zero(f"{BRIDGE_AMOUNT_SOURCES[name]}_amount").alias(name)
        for name in names
    ]


def build_ledger_bridge(reconciliation: Reconciliation) -> DataFrame:
    """Bridge the primary total to the counterpart total per flow and date, and flag whether it balances."""
    unpriced_rows = F.col("unpriced").alias("unpriced_rows")
    bridge = reconciliation.totals().select(
        FLOW, DATE, *_bridge_amounts(*BRIDGE_AMOUNT_SOURCES), unpriced_rows
    )
    primary_balanced = F.expr(
        "primary_amount - reversed_amount - primary_break_amount = matched_amount"
    )
    counterpart_balanced = F.expr(
        "counterpart_amount - counterpart_break_amount = matched_amount"
    )
    return bridge.withColumn("balanced", primary_balanced & counterpart_balanced)


def compute_monthly_outcomes(reconciliation: Reconciliation) -> DataFrame:
    """Compute outcomes per flow and month, allowing records to match on any date in the same calendar month."""
    records = reconciliation.records().withColumn("month", to_year_month(DATE))
    return compute_stage_totals(
        records, (FLOW, "month"), reconciliation.resequence
    ).select(
        FLOW,
        "month",
        F.col("survivors").alias("approved_rows"),
        "matched",
        "primary_breaks",
        "counterpart_breaks",
        *_bridge_amounts(
            "matched_amount", "primary_break_amount", "counterpart_break_amount"
        ),
    )


def compute_suspense_balance(reconciliation: Reconciliation) -> DataFrame:
    """Compute the running unreconciled balance (primary minus counterpart breaks) per flow and calendar day."""
    totals = reconciliation.totals()
    movements = inline_or_materialize(
        totals.select(FLOW, DATE, "primary_breaks_amount", "counterpart_breaks_amount")
    )
    start_date, end_date = (
        F.lit(day).cast("date")
        for day in movements.agg(F.min(DATE), F.max(DATE)).first()
    )
    date_spine = (
        movements.select(FLOW)
        .distinct()
        .withColumn(DATE, explode_date_range(start_date, end_date))
    )
    increase = coalesce_zero("primary_breaks_amount")
    decrease = coalesce_zero("counterpart_breaks_amount")
    closing_balance = F.sum(increase - decrease).over(
        Window.partitionBy(FLOW).orderBy(DATE)
    )
    return date_spine.join(movements, [FLOW, DATE], "left").select(
        FLOW,
        DATE,
        to_money(closing_balance - increase + decrease).alias("opening_balance"),
        increase.alias("primary_amount"),
        decrease.alias("counterpart_amount"),
        to_money(closing_balance).alias("closing_balance"),
    )


def compute_net_positions(reconciliation: Reconciliation) -> DataFrame:
    """Compute the received, sent, net and unposted net amounts per date and counterparty bank."""
    is_outgoing = F.col(FLOW) == OUTGOING_EFT
    signed_amount = F.when(is_outgoing, -to_money("amount")).otherwise(
        to_money("amount")
    )
    approved = (
        reconciliation.rows("other_bank")
        .filter(is_approved())
        .fillna("UNKNOWN", ["other_bank"])
    )
    daily_positions = approved.groupBy(DATE, "other_bank").agg(
        F.count("*").alias("total"),
        sum_amounts(where=~is_outgoing).alias("received"),
        sum_amounts(where=is_outgoing).alias("sent"),
        sum_amounts(signed_amount).alias("net_position"),
        sum_amounts(signed_amount, has_outcome(BREAK)).alias("unposted_net"),
    )
    month_to_date_window = Window.partitionBy(
        "other_bank", to_year_month(DATE)
    ).orderBy(DATE)
    return daily_positions.withColumn(
        "month_to_date", F.sum("net_position").over(month_to_date_window)
    )


def compute_booking_totals(staging: Tables) -> DataFrame:
    """Aggregate the bank's records by source, business date and booking date."""
    booking_date = parse_compact_date(F.col("accounting_date")).alias("booking_date")
    records = normalize_all(
        staging,
        BANK_RECORD_LEDGERS,
        "source",
        DATE,
        booking_date,
        "amount",
        "response_code",
    )
    totals = records.groupBy("source", DATE, "booking_date").agg(
        F.count("*").alias("total"),
        sum_amounts().alias("amount"),
        sum_amounts(where=F.col("response_code") == APPROVED_RESPONSE).alias(
            "approved_amount"
        ),
    )
    return totals.withColumn(
        "other_month", to_year_month(DATE) != to_year_month("booking_date")
    )


def control_total_proof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bridge the daily control totals of the two ledgers and check that they balance."""
    return build_ledger_bridge(Reconciliation.from_folder(spark, data_dir))


def recon_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile at monthly grain for the month-end close, eliminating day-to-day timing differences."""
    return compute_monthly_outcomes(Reconciliation.from_folder(spark, data_dir))


def suspense_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each flow's daily unreconciled balance as a suspense account."""
    return compute_suspense_balance(Reconciliation.from_folder(spark, data_dir))


def bank_net_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily net settlement position against each counterparty bank."""
    return compute_net_positions(
        Reconciliation.from_folder(spark, data_dir, CLEARING_FLOWS)
    )


def accounting_cutoff_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report totals by business date and booking date, flagging those booked in a different month."""
    return compute_booking_totals(TableFolder(spark, data_dir))
