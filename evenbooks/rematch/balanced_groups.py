"""Many-to-many matching: clear groups of breaks whose amounts balance across the two ledgers.

With enough breaks, some subset adds up to almost any amount, so each group must also satisfy a grouping
rule, recorded as its ``basis``. Rules run in this order on the remaining breaks of each flow and day:

``payer_stretch``  a payer's consecutive breaks, ending when the payer's running balance between
                   the two ledgers next returns to its value before the first break;
``payer_sitting``  all breaks in a payer's session (bounded by long gaps), except at most two outliers;
``payer_total``    all of a payer's remaining breaks for the day;
``time_stretch``   consecutive breaks within a short interval, regardless of payer.

All groups of these types are found, regardless of size. Each includes both sides and balances exactly,
and no break belongs to more than one. Round amounts can balance by chance, so a ``time_stretch`` is a
suggested match that needs manual review. Ungrouped breaks stay ``open``.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evenbooks.functions.amounts import to_money
from evenbooks.functions.identifiers import is_non_empty
from evenbooks.functions.times import epoch_seconds
from evenbooks.operators.intervals import select_non_overlapping
from evenbooks.operators.matching import is_side
from evenbooks.operators.ordered import with_running_values
from evenbooks.operators.skew import skew_aware_join
from evenbooks.plans.reconciliation import Reconciliation
from evenbooks.rematch.pairing import PAYER_FIELDS, payer
from evenbooks.rematch.waterfall import OPEN, apply_rules
from evenbooks.schema import DATE, FLOW, PRIMARY, ROW_KEY
from evenbooks.sources.scratch import materialize

DAY_KEY = (DATE, FLOW)
PAYER_DAY_KEY = ("payer", *DAY_KEY)
TIME_ORDER = ("second", "side", "id", "amount", "rn")


def group_balanced_breaks(
    breaks: DataFrame, payer_seconds: int = 3_600, cross_payer_seconds: int = 300
) -> DataFrame:
    """Label every break with its group's ``basis`` and ``group_id``. The id is null for open breaks.

    ``payer_seconds`` is both the maximum length of a single-payer interval and the session gap threshold.
    Cross-payer intervals last at most ``cross_payer_seconds``. Breaks without an event time are only
    eligible for ``payer_total``.
    """
    rules = {
        "payer_stretch": partial(
            _find_balanced_intervals, scope=PAYER_DAY_KEY, seconds=payer_seconds
        ),
        "payer_sitting": partial(_find_balanced_sessions, pause=payer_seconds),
        "payer_total": _find_balanced_days,
        "time_stretch": partial(
            _find_balanced_intervals, scope=DAY_KEY, seconds=cross_payer_seconds
        ),
    }
    grouped_df = apply_rules(
        breaks.withColumn("payer", F.when(is_non_empty(payer()), payer())), rules
    )
    return grouped_df.select(
        *ROW_KEY, "payer", "event_time", F.col("resolved_by").alias("basis"), "group_id"
    )


def _group_id(*key_cols: str) -> Column:
    return F.md5(F.to_json(F.struct(*key_cols))).alias("group_id")


def _with_signed_amounts(breaks: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Select breaks eligible for grouping, with amounts added for the primary side and negated for the counterpart."""
    return (
        breaks.filter("amount <> 0")
        .dropna(subset=list(scope))
        .select(
            *ROW_KEY,
            "payer",
            epoch_seconds(F.col("event_time")).alias("second"),
            F.when(is_side(PRIMARY), to_money("amount"))
            .otherwise(-to_money("amount"))
            .alias("signed"),
            is_side(PRIMARY).cast("int").alias("ours"),
            F.lit(1).alias("one"),
        )
    )


def _find_balanced_days(breaks: DataFrame) -> DataFrame:
    eligible_df = _with_signed_amounts(breaks, PAYER_DAY_KEY)
    payer_days_df = eligible_df.groupBy(*PAYER_DAY_KEY).agg(
        F.expr("sum(signed) = 0 AND min(ours) < max(ours) AS balances")
    )
    return skew_aware_join(
        eligible_df, payer_days_df.filter("balances"), PAYER_DAY_KEY, "left_semi"
    ).select(*ROW_KEY, _group_id(*PAYER_DAY_KEY))


def _find_balanced_intervals(
    breaks: DataFrame, scope: Sequence[str], seconds: int
) -> DataFrame:
    """Group consecutive breaks into zero-sum intervals using prefix sums.

    An interval ends when the running total next returns to its value before the interval's first break.
    If two intervals overlap, the earlier one is kept.
    """
    running_sums = {"place": "one", "total": "signed", "primaries": "ours"}
    prefix_sums_df = materialize(
        with_running_values(
            _with_signed_amounts(breaks, scope).filter("second IS NOT NULL"),
            scope,
            TIME_ORDER,
            running_sums,
        )
    )
    end_struct = (
        "named_struct('place', place, 'second', second, 'primaries', primaries + ours)"
    )
    stack_expr = (
        f"stack(2, total, NULL, total + signed, {end_struct}) AS (level, ending)"
    )
    endpoints_df = prefix_sums_df.selectExpr(
        *scope,
        "place AS first",
        "-place AS backwards",
        "second",
        "primaries",
        stack_expr,
    )
    candidates_df = (
        with_running_values(
            endpoints_df, ["level", *scope], ["backwards"], latest={"end": "ending"}
        )
        .filter(f"ending IS NULL AND end.second - second <= {seconds}")
        .filter("end.primaries - primaries BETWEEN 1 AND end.place - first")
    )
    intervals_df = select_non_overlapping(
        materialize(candidates_df.selectExpr(*scope, "first", "end.place AS last")),
        scope,
    )
    start_markers_df = intervals_df.selectExpr(
        *scope, "first AS place", "0 AS one", "last AS opens_until"
    )
    timeline_df = prefix_sums_df.unionByName(start_markers_df, allowMissingColumns=True)
    forward_filled_df = with_running_values(
        timeline_df, scope, ["place", "one"], latest={"last": "opens_until"}
    )
    return forward_filled_df.filter("one = 1 AND place <= last").select(
        *ROW_KEY, _group_id(*scope, "last")
    )


def _find_balanced_sessions(breaks: DataFrame, pause: int) -> DataFrame:
    """Sessionize each payer's breaks and group the sessions that balance once outliers are excluded.

    When several breaks qualify equally as outliers, the latest ones are excluded.
    """
    timestamped_df = _with_signed_amounts(breaks, PAYER_DAY_KEY).filter(
        "second IS NOT NULL"
    )
    new_session_flag = F.expr(f"int(second - previous > {pause}) AS after_pause")
    flagged_df = with_running_values(
        timestamped_df, PAYER_DAY_KEY, TIME_ORDER, latest={"previous": "second"}
    ).select("*", new_session_flag)
    sessionized_df = materialize(
        with_running_values(
            materialize(flagged_df),
            PAYER_DAY_KEY,
            TIME_ORDER,
            sums={"pauses": "after_pause"},
        )
    )
    sessionized_df = sessionized_df.withColumn(
        "sitting", F.expr("pauses + coalesce(after_pause, 0)")
    )
    session_key = [*PAYER_DAY_KEY, "sitting"]
    balanced_df = materialize(
        skew_aware_join(
            sessionized_df,
            _find_session_outliers(sessionized_df, session_key),
            session_key,
            "inner",
        )
    )
    ranked_df = with_running_values(
        balanced_df, ["signed", "ours", *session_key], TIME_ORDER, sums={"rank": "one"}
    )
    is_outlier = "exists(strays, stray -> stray.signed = signed AND stray.ours = ours AND rank >= stray.kept)"
    return ranked_df.filter(f"NOT {is_outlier}").select(
        *ROW_KEY, _group_id(*session_key)
    )


def _find_session_outliers(
    sessionized_df: DataFrame, session_key: Sequence[str]
) -> DataFrame:
    """Return the outliers (``strays``) to exclude from each session that can be balanced.

    The fewest outliers are preferred, with ties broken by lowest signed amount, and the remaining group
    must outnumber them. A single outlier equals the session's net amount; a pair sums to it and is found
    by joining on the remainder. Each outlier is identified by signed amount and side, and ``kept`` is
    the number of breaks with that amount and side that stay in the group.
    """
    amount_counts_df = materialize(
        sessionized_df.groupBy(*session_key, "signed", "ours").count()
    )
    totals_df = amount_counts_df.groupBy(*session_key).agg(
        to_money(F.sum(F.col("signed") * F.col("count"))).alias("net"),
        F.sum("count").alias("size"),
        F.sum(F.col("ours") * F.col("count")).alias("primaries"),
    )
    totals_df = materialize(totals_df.filter("primaries BETWEEN 1 AND size - 1"))
    complements_df = amount_counts_df.selectExpr(
        *session_key, "signed AS rest", "ours AS other_ours", "count AS other_count"
    )
    remainders_df = skew_aware_join(
        amount_counts_df, totals_df, session_key, "inner"
    ).withColumn("rest", to_money(F.col("net") - F.col("signed")))
    same_amount_and_side = "int(signed = rest AND ours = other_ours)"
    pairs_df = remainders_df.join(complements_df, [*session_key, "rest"]).filter(
        f"signed <= rest AND other_count > {same_amount_and_side}"
    )
    first_outlier = "named_struct('signed', signed, 'ours', ours, 'kept', count - 1)"
    second_outlier = f"named_struct('signed', rest, 'ours', other_ours, 'kept', other_count - 1 - {same_amount_and_side})"
    session_cols = [*session_key, "size", "primaries"]
    candidates_df = (
        pairs_df.selectExpr(
            *session_cols, f"array({first_outlier}, {second_outlier}) AS strays"
        )
        .union(
            remainders_df.filter("rest = 0").selectExpr(
                *session_cols, f"array({first_outlier})"
            )
        )
        .union(totals_df.filter("net = 0").selectExpr(*session_cols, "array()"))
        .filter("size > 2 * size(strays)")
        .filter(
            "primaries - size(array_remove(strays.ours, 0)) BETWEEN 1 AND size - size(strays) - 1"
        )
    )
    return candidates_df.groupBy(*session_key).agg(
        F.min(F.struct(F.size("strays"), "strays"))["strays"].alias("strays")
    )


def many_to_many_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match breaks still open after the second-pass rules into balanced groups, regardless of id or order."""
    rematched_df = apply_rules(
        Reconciliation.from_folder(spark, data_dir).breaks(*PAYER_FIELDS)
    )
    return group_balanced_breaks(
        rematched_df.filter(F.col("resolved_by") == OPEN).drop("resolved_by")
    )
