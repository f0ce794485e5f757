"""Root cause analysis for individual breaks, and outage detection."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from evenbooks.functions.amounts import sum_amounts
from evenbooks.functions.identifiers import is_non_empty
from evenbooks.functions.times import epoch_seconds, hour_start
from evenbooks.operators.matching import break_runs, has_outcome, is_approved, is_side
from evenbooks.operators.runs import expand_runs
from evenbooks.operators.skew import skew_aware_join
from evenbooks.plans.flows import APPROVED_RESPONSE, CLEARING_FLOWS
from evenbooks.plans.reconciliation import Reconciliation
from evenbooks.schema import BREAK, COUNTERPART, DATE, FLOW, MATCH_KEY, PRIMARY, ROW_KEY
from evenbooks.sources.ledgers import EBRA
from evenbooks.sources.scratch import materialize


def classify_break_causes(
    reconciliation: Reconciliation, max_days: int = 7
) -> DataFrame:
    """Label each break with the first ``cause`` that applies, in this order.

    ``missing_key``     the id or amount is null, so the record can never match;
    ``placeholder_id``  the id is all zeros;
    ``reversal``        a reversal cancelled an original with the same key;
    ``surplus_repeat``  the key has a match, and this record is an extra duplicate;
    ``other_date``      the other ledger has a break with the same id and amount within ``max_days``;
    ``other_amount``    the other ledger has a break with the same id and date;
    ``other_flow``      another flow has an opposite-side break with the same id, amount and date;
    ``unexplained``     none of the above.

    All breaks on one side of a match key have the same cause, so it is computed once per key.
    The window frames are bounded at one row per date or per flow. The number of amounts per
    id is unbounded, so that check uses an aggregation instead of a window.
    """
    break_keys = materialize(
        reconciliation.keys().filter("primary_breaks + counterpart_breaks > 0")
    )
    break_counts = {side: F.col(f"{side}_breaks") for side in (PRIMARY, COUNTERPART)}
    id_totals = break_keys.groupBy(FLOW, DATE, "id").agg(
        *(F.sum(count).alias(f"{side}_of_id") for side, count in break_counts.items())
    )
    date_window = (
        Window.partitionBy("id", "amount", FLOW)
        .orderBy(F.unix_date(DATE))
        .rangeBetween(-max_days, max_days)
    )
    cross_flow_window = Window.partitionBy("id", "amount", DATE)
    cause_flags = {}
    for side, count in break_counts.items():
        cause_flags[f"{side}_other_date"] = F.sum(count).over(date_window) > count
        cause_flags[f"{side}_other_amount"] = F.col(f"{side}_of_id") > count
        cause_flags[f"{side}_other_flow"] = F.sum(count).over(cross_flow_window) > count
    flagged_keys = (
        skew_aware_join(break_keys, id_totals, [FLOW, DATE, "id"])
        .repartition("id", "amount")
        .withColumns(cause_flags)
    )

    def has_opposite_break(cause: str) -> Column:
        return F.when(is_side(PRIMARY), F.col(f"{COUNTERPART}_{cause}")).otherwise(
            F.col(f"{PRIMARY}_{cause}")
        )

    cause = (
        F.when(F.expr("id IS NULL OR amount IS NULL"), "missing_key")
        .when(F.expr("id = ''"), "placeholder_id")
        .when(F.expr("cancelled > 0"), "reversal")
        .when(F.expr("matched > 0"), "surplus_repeat")
        .when(has_opposite_break("other_date"), "other_date")
        .when(has_opposite_break("other_amount"), "other_amount")
        .when(has_opposite_break("other_flow"), "other_flow")
        .otherwise("unexplained")
    )
    runs = break_runs(flagged_keys).select(
        *MATCH_KEY, "side", "first_rn", "size", cause.alias("cause")
    )
    return expand_runs(runs).select(*ROW_KEY, "cause")


def find_posted_declines(reconciliation: Reconciliation) -> DataFrame:
    """Return counterpart breaks whose match key has a declined attempt in the clearing log."""
    declined = reconciliation.staging[EBRA.table].filter(
        F.col("response_code") != APPROVED_RESPONSE
    )
    code_overrides = {
        "decline_code": F.col("response_code"),
        "response_code": F.lit(APPROVED_RESPONSE),
    }
    declined_as_approved = declined.withColumns(code_overrides)
    declined_reconciliation = replace(
        reconciliation,
        staging={EBRA.table: declined_as_approved},
        known_screens=reconciliation.screens,
    )
    attempts = (
        declined_reconciliation.records([PRIMARY], keep=["decline_code"])
        .groupBy(*MATCH_KEY)
        .agg(
            F.count("*").alias("attempts"), F.min("decline_code").alias("decline_code")
        )
    )
    unmatched_postings = materialize(
        reconciliation.breaks("response_code").filter(
            is_side(COUNTERPART) & is_non_empty("id")
        )
    )
    posted_declines = skew_aware_join(unmatched_postings, attempts, MATCH_KEY, "inner")
    return posted_declines.selectExpr(
        *MATCH_KEY, "rn", "attempts", "decline_code", "response_code AS posting_code"
    )


def find_outage_windows(
    reconciliation: Reconciliation, min_breaks: int = 3, min_share: float = 0.75
) -> DataFrame:
    """Find each flow's periods of consecutive hours in which most approved transactions were not posted.

    An hour qualifies if it has at least ``min_breaks`` breaks and they make up at least ``min_share``
    of its transactions. Hours are bucketed by event time, so an outage can span midnight.
    """
    is_break = has_outcome(BREAK)
    hourly_totals = (
        reconciliation.rows("event_time")
        .filter(is_approved() & F.isnotnull("event_time"))
        .groupBy(FLOW, hour_start(F.col("event_time")).alias("hour"))
        .agg(
            F.count("*").alias("rows"),
            F.count_if(is_break).alias("breaks"),
            sum_amounts(where=is_break).alias("amount"),
        )
    )
    outage_hours = hourly_totals.filter(
        (F.col("breaks") >= min_breaks) & (F.col("breaks") >= min_share * F.col("rows"))
    )
    island_id = epoch_seconds(F.col("hour")) / 3600 - F.row_number().over(
        Window.partitionBy(FLOW).orderBy("hour")
    )
    return (
        outage_hours.withColumn("stretch", island_id)
        .groupBy(FLOW, "stretch")
        .agg(
            F.min("hour").alias("window_start"),
            F.expr("max(hour) + INTERVAL 1 HOUR").alias("window_end"),
            F.sum("rows").alias("approved_rows"),
            F.sum("breaks").alias("breaks"),
            sum_amounts().alias("break_amount"),
        )
        .drop("stretch")
    )


def break_root_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each break by its most likely root cause so it can be routed to the right team."""
    return classify_break_causes(Reconciliation.from_folder(spark, data_dir))


def declined_but_posted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unmatched postings whose original transaction was declined by the central bank."""
    return find_posted_declines(
        Reconciliation.from_folder(spark, data_dir, CLEARING_FLOWS)
    )


def outage_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect posting system outages, each of which accounts for many breaks."""
    return find_outage_windows(Reconciliation.from_folder(spark, data_dir))
