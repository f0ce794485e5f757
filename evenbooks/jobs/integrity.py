"""Integrity check that finds the dates whose stored results need a rerun.

Detail and summary are not written atomically, and a rerun does not update other dates even when
new test traces would change them. This check detects both partial writes and stale results.
"""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenbooks.functions.amounts import to_money
from evenbooks.jobs.loading import load_complete_dates, restore_history
from evenbooks.jobs.reconcile import store_results, build_reconciliation_from_store
from evenbooks.plans import results
from evenbooks.plans.flows import STANDARD_FLOWS, Flow
from evenbooks.plans.reconciliation import Reconciliation
from evenbooks.schema import DATE, DETAIL_SCHEMA, FLOW
from evenbooks.sources.store import Store
from evenbooks.sources.tables import union_all


def find_results_to_rerun(
    store: Store,
    dates: Collection[date] | None = None,
    flows: Sequence[Flow] = STANDARD_FLOWS,
) -> DataFrame:
    """Return the flows and dates whose stored results are inconsistent or stale.

    Results are ``half_written`` if the summary's outcomes differ from the stored detail's, and ``outdated``
    if the summary or any detail field differs from a recomputation from the staging tables. Detail rows
    are compared by the sum of their hashes, which avoids shuffling the stored rows.
    """
    recomputed = build_reconciliation_from_store(store, dates, flows)
    metrics = F.struct("total", "amount")
    keys = [FLOW, DATE, "status"]
    version_dfs = (
        store.summary.read(dates).select(*keys, metrics.alias("summary")),
        recomputed.summary().select(*keys, metrics.alias("fresh_summary")),
        _checksum_detail(store.detail.read(dates)).select(
            *keys, metrics.alias("detail"), "content"
        ),
        _checksum_detail(recomputed.detail()).select(
            *keys, F.col("content").alias("fresh_content")
        ),
    )
    unioned = union_all(version_dfs, fill_missing=True).filter(
        F.col(FLOW).isin([flow.name for flow in flows])
    )
    by_status = unioned.groupBy(*keys).agg(
        *(F.max(name).alias(name) for name in unioned.columns if name not in keys)
    )
    is_outcome = F.isnotnull("detail") | results.status_to_stage(flows).isin(
        *results.OUTCOME_STAGES
    )
    checks = by_status.groupBy(FLOW, DATE).agg(
        (F.count_if(is_outcome & F.expr("NOT summary <=> detail")) > 0).alias(
            "half_written"
        ),
        F.bool_or(
            F.expr("NOT (summary <=> fresh_summary AND content <=> fresh_content)")
        ).alias("outdated"),
    )
    return checks.filter("half_written OR outdated")


def _checksum_detail(detail: DataFrame) -> DataFrame:
    """Compute totals and a checksum per flow, date and status. xxhash64 skips nulls, so null flags are hashed too."""
    row_hash = F.xxhash64(
        *(col for name in DETAIL_SCHEMA for col in (F.isnull(name), name))
    )
    return detail.groupBy(FLOW, DATE, "status").agg(
        F.count("*").alias("total"),
        F.sum(to_money("amount")).alias("amount"),
        F.sum(to_money(row_hash)).alias("content"),
    )


def outdated_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the staged history, load the new files, and return the flows and dates that now need a rerun."""
    store, feeds = restore_history(spark, data_dir)
    store_results(Reconciliation.from_folder(spark, data_dir), store, strict=False)
    load_complete_dates(store, feeds)
    return find_results_to_rerun(store)
