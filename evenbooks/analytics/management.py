"""Match rates, totals and rankings for management reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from evenbooks.functions.amounts import to_money, sum_amounts
from evenbooks.functions.times import to_year_month, seconds_between
from evenbooks.operators.matching import has_outcome, is_side
from evenbooks.operators.ordered import with_running_values
from evenbooks.operators.skew import skew_aware_join
from evenbooks.plans.flows import CLEARING_FLOWS
from evenbooks.plans.reconciliation import Reconciliation, partner
from evenbooks.plans.results import outcome_stage
from evenbooks.schema import BREAK, COUNTERPART, DATE, FLOW, PRIMARY, REVERSED
from evenbooks.sources.scratch import materialize

ALL = "ALL"


def compute_match_rates(
    reconciliation: Reconciliation,
    lookback_days: int = 28,
    min_breaks: int = 5,
    spike_factor: int = 2,
) -> DataFrame:
    """Compute each flow's daily match rate and its trailing rate over the previous ``lookback_days`` days.

    ``alert`` is set when a day has at least ``min_breaks`` primary breaks and its break rate
    exceeds ``spike_factor`` times the trailing break rate.
    """
    trailing_window = (
        Window.partitionBy(FLOW)
        .orderBy(F.unix_date(DATE))
        .rangeBetween(-lookback_days, -1)
    )
    approved, matched, breaks = map(F.col, ("survivors", "matched", "primary_breaks"))
    trailing_approved, trailing_matched, trailing_breaks = (
        F.sum(c).over(trailing_window) for c in (approved, matched, breaks)
    )
    is_spike = (
        to_money(breaks) * trailing_approved
        > to_money(trailing_breaks) * approved * spike_factor
    )
    return (
        reconciliation.totals()
        .filter(approved > 0)
        .select(
            FLOW,
            DATE,
            approved.alias("approved_rows"),
            matched,
            (matched / approved).alias("match_rate"),
            (trailing_matched / trailing_approved).alias("trailing_rate"),
            F.coalesce((breaks >= min_breaks) & is_spike, F.lit(False)).alias("alert"),
        )
    )


def roll_up_outcomes(reconciliation: Reconciliation) -> DataFrame:
    """Roll up matched pairs and breaks by month, flow and kind, with subtotals and a grand total.

    Exact distinct counts are not additive, so every rollup level needs account-level data. To limit
    its size, rows are pre-aggregated by account, month, flow and kind, with days stored as a bitmask.
    """
    levels = ["month", FLOW, "kind"]
    kind = F.replace(outcome_stage(), F.lit("_breaks"), F.lit("_break"))
    rows = reconciliation.rows("origin_account").withColumns(
        {"month": to_year_month(DATE), "kind": kind}
    )
    outcomes = rows.dropna(subset="kind")
    account_totals = materialize(
        outcomes.groupBy(
            *levels, F.nullif("origin_account", F.lit("")).alias("account")
        ).agg(
            F.count("*").alias("total"),
            sum_amounts().alias("amount"),
            F.expr(f"bit_or(1L << day({DATE}))").alias("days"),
        )
    )
    measures = (F.sum("total").alias("total"), sum_amounts().alias("amount"))
    monthly_grouping_sets = [
        [*levels[:depth], "of_month"] for depth in range(len(levels) + 1)
    ]
    totals = (
        account_totals.withColumn("of_month", F.col("month"))
        .groupingSets(monthly_grouping_sets, *levels, "of_month")
        .agg(*measures, F.bit_count(F.bit_or("days")).alias("days"))
        .fillna(ALL, levels)
        .groupBy(*levels)
        .agg(*measures, F.sum("days").alias("business_dates"))
    )
    account_counts = (
        account_totals.rollup(*levels)
        .agg(F.count_distinct("account").alias("accounts"))
        .fillna(ALL, levels)
    )
    return totals.join(account_counts, levels)


def build_bank_scorecard(reconciliation: Reconciliation) -> DataFrame:
    """Build a monthly scorecard for each counterparty bank, ranked by break rate.

    Reports original, reversal and break counts and the exact median posting delay. The median is
    computed from a histogram of delays, which avoids gathering all of a large bank's pairs in one task.
    """
    group_keys = ["month", "other_bank"]
    delay = seconds_between(F.col("event_time"), partner(COUNTERPART, "event_time"))
    histogram = materialize(
        reconciliation.rows(
            "event_time",
            "other_bank",
            extend={"month": to_year_month(DATE), "delay": delay},
        )
        .filter(is_side(PRIMARY) & F.isnotnull("other_bank"))
        .groupBy(*group_keys, "outcome", "delay")
        .agg(F.count("*").alias("rows"))
    )
    counts = histogram.groupBy(*group_keys).agg(
        F.sum("rows").alias("originals"),
        F.sum(F.when(has_outcome(REVERSED), F.col("rows")).otherwise(0)).alias(
            "reversed"
        ),
        F.sum(F.when(has_outcome(BREAK), F.col("rows")).otherwise(0)).alias("breaks"),
    )
    break_rate = F.col("break_rate")
    rank_window = Window.partitionBy("month").orderBy(break_rate.desc())
    return (
        counts.withColumn(
            "break_rate", F.try_divide("breaks", F.expr("originals - reversed"))
        )
        .join(
            _compute_median_delays(histogram.dropna(subset="delay"), group_keys),
            group_keys,
            "left",
        )
        .withColumn(
            "break_rank", F.when(break_rate.isNotNull(), F.rank().over(rank_window))
        )
    )


def _compute_median_delays(histogram: DataFrame, keys: list[str]) -> DataFrame:
    group_sizes = histogram.groupBy(*keys).agg(F.sum("rows").alias("size"))
    cumulative = skew_aware_join(
        with_running_values(histogram, keys, ["delay"], {"below": "rows"}),
        group_sizes,
        keys,
    )
    is_median_bin = F.expr("2 * below <= size AND size <= 2 * (below + rows)")
    return (
        cumulative.filter(is_median_bin)
        .groupBy(*keys)
        .agg(F.avg("delay").alias("median_delay"))
    )


def daily_match_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each flow's daily match rate with its trailing four-week rate, and flag spikes in breaks."""
    return compute_match_rates(Reconciliation.from_folder(spark, data_dir))


def monthly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up outcomes by month, flow and kind."""
    return roll_up_outcomes(Reconciliation.from_folder(spark, data_dir))


def counterparty_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank counterparty banks by break rate for each month."""
    return build_bank_scorecard(
        Reconciliation.from_folder(spark, data_dir, CLEARING_FLOWS)
    )
