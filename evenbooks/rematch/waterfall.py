"""Waterfall matching: apply the rematch rules in order, from strictest to loosest.

Late postings are matched first because both id and amount agree. The split and tolerance
rules still require the same id. Matching by payer and time ignores the id, so it runs last.
"""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenbooks.operators.runs import encode_runs
from evenbooks.operators.skew import null_safe_join, skew_aware_join
from evenbooks.plans.reconciliation import Reconciliation
from evenbooks.rematch.pairing import (
    PAYER_FIELDS,
    pair_by_payer_and_time,
    carry_forward,
    unpivot_pairs,
    within_tolerance,
)
from evenbooks.rematch.sums import find_balanced_splits
from evenbooks.schema import DATE, FLOW, MATCH_KEY, ROW_KEY
from evenbooks.sources import scratch
from evenbooks.sources.scratch import (
    materialize,
    materialize_with_cleanup,
    drop_working_tables,
)
from evenbooks.sources.tables import union_all

OPEN = "open"
# The row key with its most selective column first, so Spark can sort using prefix comparisons.
JOIN_KEY = ("id", "rn", "amount", "side", DATE, FLOW)

# A rule takes the open breaks and returns the row keys of those it resolves, plus any rule-specific columns.
Rule = Callable[[DataFrame], DataFrame]


def _match_balanced_splits(breaks: DataFrame) -> DataFrame:
    eligible = breaks.filter("amount IS NOT NULL")
    splits = find_balanced_splits(eligible.withColumn("size", F.lit(1)))
    return skew_aware_join(eligible, splits, [FLOW, DATE, "id"], "left_semi").select(
        *ROW_KEY
    )


STANDARD_RULES: Mapping[str, Rule] = {
    "carry_forward": lambda breaks: unpivot_pairs(
        carry_forward(encode_runs(breaks, MATCH_KEY)), DATE
    ),
    "split": _match_balanced_splits,
    "tolerance": lambda breaks: unpivot_pairs(
        within_tolerance(encode_runs(breaks, MATCH_KEY)), "amount"
    ),
    "payer_time": lambda breaks: unpivot_pairs(pair_by_payer_and_time(breaks), "id"),
}


def apply_rules(
    breaks: DataFrame, rules: Mapping[str, Rule] = STANDARD_RULES
) -> DataFrame:
    """Return all breaks with ``resolved_by`` set to the rule that matched them, or ``open``.

    Each rule receives only the breaks that earlier rules left unresolved. The input is materialized
    once, and each rule stores only its matches. The remaining breaks are materialized only when those
    matches are too large to broadcast, so the next rule does not repeat the shuffle on every read.
    """
    spark = breaks.sparkSession
    all_breaks = materialize(breaks)
    open_breaks = all_breaks
    intermediates = []
    rule_results = []
    for step, (name, rule) in enumerate(rules.items(), 1):
        resolved = materialize_with_cleanup(spark, partial(rule, open_breaks))
        rule_results.append(resolved.withColumn("resolved_by", F.lit(name)))
        if step < len(rules):
            can_broadcast = resolved.count() <= scratch.MAX_PINNED_ROWS
            open_breaks = null_safe_join(
                open_breaks,
                F.broadcast(resolved) if can_broadcast else resolved,
                JOIN_KEY,
                "left_anti",
            )
            if not can_broadcast:
                intermediates.append(open_breaks := materialize(open_breaks))
                drop_working_tables(*intermediates[:-1])
    drop_working_tables(*intermediates)
    labeled = null_safe_join(
        all_breaks, union_all(rule_results, fill_missing=True), JOIN_KEY, "left"
    )
    return labeled.fillna(OPEN, "resolved_by")


def waterfall_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the rematch rules in order and mark unresolved breaks as ``open`` for manual review."""
    breaks = Reconciliation.from_folder(spark, data_dir).breaks(*PAYER_FIELDS)
    return apply_rules(breaks).select(*ROW_KEY, "resolved_by")
