"""One-to-one matching rules for primary and counterpart breaks, each relaxing one column of the match key."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from evenbooks.functions.identifiers import is_non_empty
from evenbooks.functions.times import epoch_seconds
from evenbooks.operators.matching import break_runs, is_side
from evenbooks.operators.nearest_first import pair_nearest_first
from evenbooks.operators.oldest_first import pair_oldest_first
from evenbooks.operators.runs import expand_runs, encode_runs
from evenbooks.plans.flows import CLEARING_FLOWS, INCOMING_PAYMENTS
from evenbooks.plans.reconciliation import Reconciliation
from evenbooks.schema import COUNTERPART, DATE, FLOW, MATCH_KEY, PRIMARY
from evenbooks.sources.scratch import materialize

# Break columns required to match by payer and time.
PAYER_FIELDS = ("origin_account", "origin_rut", "event_time")


def carry_forward(runs: DataFrame, max_days: int = 7) -> DataFrame:
    """Pair break runs with the same flow, id and amount across dates, in FIFO order.

    Handles late-arriving postings. Breaks on the same date are never paired, and data for
    later dates never changes an existing pair.
    """
    return pair_oldest_first(
        runs.dropna(subset=["id", "amount"]), ["id", "amount", FLOW], DATE, max_days
    )


def within_tolerance(runs: DataFrame, tolerance: int = 100) -> DataFrame:
    """Pair break runs with the same flow, date and id whose amounts are within ``tolerance``, closest first."""
    eligible = runs.filter(is_non_empty("id") & F.isnotnull("amount")).withColumn(
        "position", F.col("amount")
    )
    return pair_nearest_first(
        eligible, ["id", DATE, FLOW], ["amount"], tolerance, tile_queues=100_000
    )


def payer() -> Column:
    """Return the payer identifier shared by a flow's two ledgers: the tax id for incoming payments, else the account."""
    return F.when(F.col(FLOW) == INCOMING_PAYMENTS, F.col("origin_rut")).otherwise(
        F.col("origin_account")
    )


def pair_by_payer_and_time(breaks: DataFrame, max_seconds: int = 300) -> DataFrame:
    """Pair breaks with the same flow, date, payer and amount within ``max_seconds``, closest first, regardless of id."""
    keys = ["amount", "payer", DATE, FLOW]
    enriched = breaks.withColumns(
        {"payer": payer(), "position": epoch_seconds(F.col("event_time"))}
    )
    eligible = enriched.filter(is_non_empty("payer")).dropna(
        subset=["amount", "position"]
    )
    return pair_nearest_first(
        encode_runs(eligible, [*keys, "id", "position"]),
        keys,
        ["id"],
        max_seconds,
        tile_queues=2_000,
    )


def unpivot_pairs(pairs: DataFrame, relaxed_col: str) -> DataFrame:
    """Unpivot each pair into one row per break. ``relaxed_col`` is the key column that may differ between sides."""
    stack_args = ", ".join(
        f"'{side}', {side}.{relaxed_col}, {side}_rn" for side in (PRIMARY, COUNTERPART)
    )
    shared_cols = (name for name in MATCH_KEY if name != relaxed_col)
    return pairs.selectExpr(
        *shared_cols, f"stack(2, {stack_args}) AS (side, {relaxed_col}, rn)"
    )


def pair_across_flows(keys: DataFrame) -> DataFrame:
    """Pair breaks with the same date, id and amount in different flows, given the reconciled match keys.

    Each side's breaks are numbered consecutively across flows and paired by that number. Numbering
    operates on runs, so a window partition holds at most two rows per flow.
    """
    key_cols = [DATE, "id", "amount"]
    eligible = keys.filter(is_non_empty("id") & F.isnotnull("amount"))
    one_sided = eligible.filter("(primary_breaks > 0) <> (counterpart_breaks > 0)")
    key_window = Window.partitionBy(*key_cols)
    cumulative_size = F.sum("size").over(
        Window.partitionBy(*key_cols, "side").orderBy(FLOW, "first_rn")
    )
    runs = (
        break_runs(one_sided)
        .withColumn(
            "has_both_sides",
            F.min("side").over(key_window) != F.max("side").over(key_window),
        )
        .filter("has_both_sides")
        .withColumn("shift", cumulative_size - F.col("size") - F.col("first_rn"))
        .select(*MATCH_KEY, "side", "first_rn", "size", "shift")
    )
    side_aggs = (
        F.max(F.when(is_side(side), F.struct(FLOW, "rn"))).alias(side)
        for side in (PRIMARY, COUNTERPART)
    )
    pairs = (
        expand_runs(runs)
        .groupBy(*key_cols, F.col("rn") + F.col("shift"))
        .agg(*side_aggs)
        .dropna()
    )
    return pairs.selectExpr(
        *key_cols,
        f"primary.{FLOW} AS primary_flow",
        "primary.rn AS primary_rn",
        f"counterpart.{FLOW} AS counterpart_flow",
        "counterpart.rn AS counterpart_rn",
    )


def carry_forward_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carry open breaks forward and clear them in FIFO order when a match arrives within a week."""
    pairs = carry_forward(Reconciliation.from_folder(spark, data_dir).break_runs())
    sides = (PRIMARY, COUNTERPART)
    side_structs = [
        F.expr(f"struct({side}.{DATE} AS day, '{side}' AS side, {side}_rn AS rn)")
        for side in sides
    ]
    return pairs.withColumns(
        {"earlier": F.least(*side_structs), "later": F.greatest(*side_structs)}
    ).selectExpr(
        FLOW,
        "id",
        "amount",
        "earlier.side AS open_side",
        "earlier.day AS open_date",
        "earlier.rn AS open_rn",
        "later.day AS clear_date",
        "later.rn AS clear_rn",
        "datediff(later.day, earlier.day) AS days_open",
    )


def amount_tolerance_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair breaks that share an id but whose amounts differ by a small fee or rounding error."""
    return within_tolerance(
        Reconciliation.from_folder(spark, data_dir).break_runs()
    ).selectExpr(
        FLOW,
        DATE,
        "id",
        "primary.amount AS primary_amount",
        "primary_rn",
        "counterpart.amount AS counterpart_amount",
        "counterpart_rn",
        "counterpart.amount - primary.amount AS difference",
    )


def payer_time_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair breaks with a missing or replaced id by payer, amount and time proximity."""
    breaks = Reconciliation.from_folder(spark, data_dir, CLEARING_FLOWS).breaks(
        *PAYER_FIELDS
    )
    return pair_by_payer_and_time(materialize(breaks)).selectExpr(
        FLOW,
        DATE,
        "amount",
        "primary.id AS primary_id",
        "primary_rn",
        "counterpart.id AS counterpart_id",
        "counterpart_rn",
        "payer",
        "abs(counterpart.position - primary.position) AS gap_seconds",
    )


def cross_flow_misroutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair matching breaks that were routed to different flows by an incorrect processing code or file."""
    return pair_across_flows(Reconciliation.from_folder(spark, data_dir).keys())
