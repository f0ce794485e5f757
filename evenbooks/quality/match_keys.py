"""Checks for records that may reconcile but still need review: duplicates, id collisions and field conflicts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evenbooks.functions.amounts import to_money
from evenbooks.functions.identifiers import normalize_check_letter, is_non_empty
from evenbooks.functions.times import minutes_between
from evenbooks.operators.matching import (
    SIDE_COUNTS,
    is_approved,
    is_side,
    derive_outcome_counts,
)
from evenbooks.operators.ordered import with_running_values
from evenbooks.plans.flows import APPROVED_RESPONSE, CLEARING_FLOWS
from evenbooks.plans.normalize import PARTY_FIELDS, with_event_time
from evenbooks.plans.reconciliation import Reconciliation
from evenbooks.schema import (
    COUNTERPART,
    DATE,
    FLOW,
    MATCH_KEY,
    PRIMARY,
    REVERSAL,
    SIDES,
)
from evenbooks.sources.scratch import materialize


def find_duplicate_keys(reconciliation: Reconciliation) -> DataFrame:
    """Return match keys duplicated within a side. ``variants`` is 1 for exact duplicates and higher for retries."""
    records_df = with_event_time(reconciliation.records()).dropna(
        subset=["id", "amount"]
    )
    variants_df = records_df.groupBy(
        *MATCH_KEY, "side", *PARTY_FIELDS, "event_time"
    ).agg(F.count("*").alias("copies"))

    def aggregate_side_stats(side: str) -> Column:
        event_time = F.when(is_side(side), F.col("event_time"))
        return F.struct(
            F.lit(side).alias("side"),
            F.sum(F.when(is_side(side), F.col("copies")).otherwise(0)).alias("copies"),
            F.count_if(is_side(side)).alias("variants"),
            F.min(event_time).alias("first_time"),
            F.max(event_time).alias("last_time"),
        ).alias(side)

    key_stats_df = variants_df.groupBy(*MATCH_KEY).agg(
        *map(aggregate_side_stats, SIDES)
    )
    counts_df = key_stats_df.withColumns(
        {count_col: F.col(side)["copies"] for count_col, side in SIDE_COUNTS.items()}
    )
    outcomes_df = derive_outcome_counts(
        counts_df.filter(F.greatest(*SIDE_COUNTS) > 1),
        F.lit(True),
        reconciliation.resequence,
    )
    break_counts = {
        PRIMARY: F.col("primary_breaks"),
        REVERSAL: F.expr("0L"),
        COUNTERPART: F.col("counterpart_breaks"),
    }
    exploded_sides = F.inline(
        F.array(
            *(
                F.col(side).withField("breaks", count)
                for side, count in break_counts.items()
            )
        )
    )
    repeated_amount = to_money(to_money("amount") * (F.col("copies") - 1)).alias(
        "repeated_amount"
    )
    duplicates_df = outcomes_df.select(*MATCH_KEY, exploded_sides).filter("copies > 1")
    return duplicates_df.select(
        FLOW,
        DATE,
        "side",
        "id",
        "amount",
        "copies",
        "variants",
        "breaks",
        "first_time",
        "last_time",
        repeated_amount,
    )


def find_short_id_collisions(reconciliation: Reconciliation) -> DataFrame:
    """Return short ids that map to multiple traces on one date, with the number of rows ambiguous to matching."""
    short_id_df = (
        reconciliation.only(lambda flow: flow.primary.short_id)
        .records([PRIMARY])
        .filter(is_non_empty("id"))
    )
    keys = [FLOW, DATE, "id"]
    # Grouping sets need only one shuffle to group by trace (to count traces) and by amount (to find shared amounts).
    grouped_df = short_id_df.groupingSets(
        [[*keys, "trace"], [*keys, "amount"]], *keys, "trace", "amount"
    ).agg(
        (F.grouping("amount") == 1).alias("by_trace"),
        F.count("*").alias("rows"),
        F.min("trace").alias("least"),
        F.max("trace").alias("greatest"),
    )
    return (
        grouped_df.filter("by_trace OR (amount IS NOT NULL AND least <> greatest)")
        .groupBy(*keys)
        .agg(
            F.count_if("by_trace").alias("traces"),
            F.min("least").alias("first_trace"),
            F.max("greatest").alias("last_trace"),
            F.expr("sum(IF(by_trace, rows, 0))").alias("total"),
            F.expr("sum(IF(by_trace, 0, rows))").alias("ambiguous_rows"),
        )
        .filter("traces > 1")
    )


def find_near_duplicate_transfers(
    reconciliation: Reconciliation, max_minutes: int = 5
) -> DataFrame:
    """Return approved transfers that repeat a payer, payee and amount under a different id within ``max_minutes``."""
    account_cols = ["origin_account", "destination_account"]
    rows_df = reconciliation.rows(
        *account_cols, "event_time", sides=(PRIMARY, REVERSAL)
    )
    is_eligible = (
        is_approved()
        & is_non_empty("id")
        & is_non_empty("origin_account")
        & is_non_empty("destination_account")
    )
    transfers_df = (
        rows_df.filter(is_eligible)
        .dropna(subset=["amount", "event_time"])
        .drop("side", "outcome")
    )
    lag_cols = {"previous_id": "id", "previous_time": "event_time"}
    return (
        with_running_values(
            materialize(transfers_df),
            [*account_cols, "amount", FLOW],
            ["event_time", "id", DATE, "rn"],
            latest=lag_cols,
        )
        .withColumn(
            "gap_minutes", minutes_between(F.col("previous_time"), F.col("event_time"))
        )
        .filter(
            (F.col("previous_id") != F.col("id"))
            & (F.col("gap_minutes") <= max_minutes)
        )
        .drop("previous_time")
    )


def find_field_conflicts(reconciliation: Reconciliation) -> DataFrame:
    """Return one row per matched pair and field where the two ledgers have different non-empty values."""
    pairs_df = reconciliation.pairs(
        "origin_account", "origin_rut", "event_time", "response_code"
    )
    # A ledger without response codes contains only approved transactions.
    flows_without_codes = [
        flow.name
        for flow in reconciliation.flows
        if "response_code" not in flow.primary.ledger.layout.fields
    ]
    response_code = F.when(
        F.col(FLOW).isin(flows_without_codes), APPROVED_RESPONSE
    ).otherwise(F.col("primary_response_code"))
    event_dates = {
        f"{side}_event_date": F.expr(f"string(date({side}_event_time))")
        for side in (PRIMARY, COUNTERPART)
    }
    fields = ("origin_account", "origin_rut", "event_date", "response_code")
    stack_args = ", ".join(
        f"'{field}', primary_{field}, counterpart_{field}" for field in fields
    )
    unpivoted_df = pairs_df.withColumns(
        {"primary_response_code": response_code, **event_dates}
    ).selectExpr(
        *MATCH_KEY,
        "rn",
        f"stack({len(fields)}, {stack_args}) AS (field_name, primary_value, counterpart_value)",
    )
    primary = F.col("primary_value")
    counterpart = F.col("counterpart_value")
    same_tax_id = (F.col("field_name") == "origin_rut") & (
        normalize_check_letter(primary) == normalize_check_letter(counterpart)
    )
    return unpivoted_df.filter(
        is_non_empty(primary)
        & is_non_empty(counterpart)
        & (primary != counterpart)
        & ~same_tax_id
    )


def repeated_match_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find id and amount combinations that occur more than once in a ledger on the same day."""
    return find_duplicate_keys(Reconciliation.from_folder(spark, data_dir))


def short_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments whose short ids collide and that may therefore be matched to the wrong record."""
    return find_short_id_collisions(Reconciliation.from_folder(spark, data_dir))


def double_charge_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transfers repeated under a new trace, which reconcile cleanly but may charge a customer twice."""
    return find_near_duplicate_transfers(
        Reconciliation.from_folder(spark, data_dir, CLEARING_FLOWS)
    )


def matched_field_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find matched pairs whose ledgers disagree on payer, event date or response code."""
    return find_field_conflicts(Reconciliation.from_folder(spark, data_dir))
