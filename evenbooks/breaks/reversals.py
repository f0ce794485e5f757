"""Detect unapplied reversals and reversed-but-posted transactions. The detail table labels neither."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from evenbooks.functions.amounts import to_money
from evenbooks.functions.identifiers import is_non_empty
from evenbooks.operators.runs import expand_runs
from evenbooks.plans.flows import CLEARING_FLOWS
from evenbooks.plans.reconciliation import Reconciliation
from evenbooks.schema import DATE, FLOW, MATCH_KEY, PRIMARY, REVERSAL


def find_unapplied_reversals(reconciliation: Reconciliation) -> DataFrame:
    """Return reversals that cancelled no original, with the original's latest date on or before the reversal.

    ``kind`` is ``surplus`` if the original has the same date as the reversal, ``late`` if it has
    an earlier date, and ``no_original`` if none is found.
    """
    history_window = Window.partitionBy("id", "amount", FLOW).orderBy(DATE)
    has_original = is_non_empty("id") & F.isnotnull("amount") & (F.col("originals") > 0)
    runs = (
        reconciliation.keys((PRIMARY, REVERSAL))
        .withColumn(
            "original_date",
            F.max(F.when(has_original, F.col(DATE))).over(history_window),
        )
        .selectExpr(
            *MATCH_KEY, "original_date", "cancelled + 1 AS first_rn", "orphans AS size"
        )
    )
    days_late = F.datediff(DATE, "original_date")
    kind = (
        F.when(days_late == 0, "surplus")
        .when(days_late > 0, "late")
        .otherwise("no_original")
    )
    return expand_runs(runs).select(
        *MATCH_KEY,
        "rn",
        "original_date",
        days_late.alias("days_late"),
        kind.alias("kind")
    )


def find_reversed_but_posted(reconciliation: Reconciliation) -> DataFrame:
    """Return match keys with a cancelled original and more postings than remaining originals, with their exposure."""
    excess = F.col("postings") - F.col("survivors")
    overposted = reconciliation.keys().filter(
        is_non_empty("id") & (F.col("cancelled") > 0) & (excess > 0)
    )
    exposure = to_money(to_money("amount") * excess).alias("exposure")
    return overposted.select(
        *MATCH_KEY,
        "originals",
        "reversals",
        "postings",
        excess.alias("excess_postings"),
        exposure
    )


def orphan_reversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """List reversals that cancelled no original on their business date, with the date of the likely original."""
    return find_unapplied_reversals(
        Reconciliation.from_folder(spark, data_dir, CLEARING_FLOWS)
    )


def reversed_but_posted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions that were reversed at the central bank but are still posted in the other ledger."""
    return find_reversed_but_posted(
        Reconciliation.from_folder(spark, data_dir, CLEARING_FLOWS)
    )
