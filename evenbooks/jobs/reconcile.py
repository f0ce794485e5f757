"""Reconcile staged dates and write the results to the detail and summary tables."""

import logging
from collections.abc import Collection, Sequence
from dataclasses import replace
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenbooks.errors import MalformedAmountError
from evenbooks.jobs.loading import load_complete_dates, restore_history
from evenbooks.jobs.trace_index import load_indexed_traces
from evenbooks.plans import results
from evenbooks.plans.flows import (
    DEFAULT_BANK,
    OTHER_PRODUCTS,
    STANDARD_FLOWS,
    Flow,
    get_screens,
)
from evenbooks.plans.reconciliation import Reconciliation
from evenbooks.schema import DATE, FLOW
from evenbooks.sources.feeds import FeedFolder
from evenbooks.sources.ledgers import EBRA
from evenbooks.sources.scratch import inline_or_materialize
from evenbooks.sources.store import DatePartitionedTable, Store

log = logging.getLogger(__name__)


class ResultRowCounts(NamedTuple):
    """Number of rows a run wrote to each result table."""

    inserted_detail: int
    inserted_summary: int


def store_results(
    reconciliation: Reconciliation,
    store: Store,
    strict: bool = True,
    more_summary: DataFrame | None = None,
) -> ResultRowCounts:
    """Overwrite the stored results for the reconciliation's flows and dates, leaving all others unchanged.

    A ``strict`` run fails on a malformed in-scope amount before writing anything. The records are
    shuffled once, for the detail: the summary's control totals come from a plain scan and
    its outcomes from the stored detail, which keeps the two tables consistent. The two
    writes are sequential, not atomic; if the job fails between them, rerun the same dates.
    """
    flows = reconciliation.flows
    flow_names = _get_flows_to_replace(reconciliation, store)
    detail = reconciliation.detail(clustered=True)
    source_totals = reconciliation.census.totals
    if strict:
        check_no_malformed_amounts(source_totals)
    dates = _get_dates_to_replace(reconciliation, store.detail, store.summary)
    inserted_detail = store.detail.replace(
        detail, dates or (), flows=flow_names, clustered=True
    )
    outcome_totals = results.compute_outcome_totals(
        store.detail.read(dates).filter(F.col(FLOW).isin(flow_names)), flows
    )
    summary = results.build_summary_rows(
        source_totals.drop("malformed").unionByName(outcome_totals), flows
    )
    if more_summary is not None:
        summary = summary.unionByName(more_summary)
    counts = ResultRowCounts(
        inserted_detail, store.summary.replace(summary, dates or (), flows=flow_names)
    )
    log.info("wrote %d detail and %d summary rows", *counts)
    return counts


def write_detail(reconciliation: Reconciliation, store: Store) -> int:
    """Overwrite only the detail, in strict mode. Intended for stores whose summary is unused."""
    flow_names = _get_flows_to_replace(reconciliation, store)
    detail = reconciliation.detail(clustered=True)
    check_no_malformed_amounts(reconciliation.census.totals)
    dates = _get_dates_to_replace(reconciliation, store.detail)
    return store.detail.replace(detail, dates or (), flows=flow_names, clustered=True)


def store_summary(reconciliation: Reconciliation, store: Store) -> int:
    """Overwrite only the summary, in strict mode. This needs only counts, so no records are sorted."""
    flow_names = _get_flows_to_replace(reconciliation, store)
    totals = inline_or_materialize(reconciliation.totals())
    check_no_malformed_amounts(totals)
    summary = results.build_summary_rows(
        results.unpivot_stages(totals), reconciliation.flows
    )
    return store.summary.replace(
        summary,
        _get_dates_to_replace(reconciliation, store.summary) or (),
        flows=flow_names,
    )


def _get_flows_to_replace(reconciliation: Reconciliation, store: Store) -> list[str]:
    if reconciliation.resequence != store.resequence:
        raise ValueError(
            f"{store.folder} holds results with resequence={store.resequence}; change its rule first"
        )
    return [flow.name for flow in reconciliation.flows]


def check_no_malformed_amounts(totals: DataFrame) -> None:
    """Raise ``MalformedAmountError`` with the affected flows and dates if the daily totals count malformed amounts."""
    if malformed_keys := totals.filter("malformed > 0").select(FLOW, DATE).collect():
        raise MalformedAmountError(map(tuple, malformed_keys))


def _get_dates_to_replace(
    reconciliation: Reconciliation, *tables: DatePartitionedTable
) -> set[date] | None:
    """Return the dates to overwrite, or None if the tables are empty, which avoids a scan."""
    return (
        reconciliation.business_dates()
        if any(table.dates() for table in tables)
        else None
    )


def build_reconciliation_from_store(
    store: Store, dates: Collection[date] | None, flows: Sequence[Flow] = STANDARD_FLOWS
) -> Reconciliation:
    """Build a reconciliation of the given staged dates, reading other dates' test traces from the trace index."""
    history = store.staging[EBRA.table].read()
    index_dir = f"{store.folder}/test_traces"
    traces_by_screen = {
        screen: load_indexed_traces(history, screen, index_dir)
        for screen in get_screens(flows)
    }
    return Reconciliation(
        store.staged(dates), flows, dates, store.resequence, traces_by_screen
    )


def reconcile_dates(
    store: Store, dates: Collection[date], flows: Sequence[Flow] = STANDARD_FLOWS
) -> ResultRowCounts:
    """Reconcile staged dates in strict mode and overwrite their stored results."""
    return store_results(build_reconciliation_from_store(store, dates, flows), store)


def reload_and_rerun(
    store: Store, feeds: FeedFolder, flows: Sequence[Flow] = STANDARD_FLOWS
) -> ResultRowCounts:
    """Load late or corrected files and rerun the reconciliation for the loaded dates only."""
    return reconcile_dates(store, load_complete_dates(store, feeds), flows)


def build_reconciled_store(
    spark: SparkSession,
    data_dir: str,
    flows: Sequence[Flow] = STANDARD_FLOWS,
    strict: bool = True,
) -> Store:
    """Return a scratch store with the results for every date staged in ``data_dir``."""
    store = Store.scratch(spark)
    store_results(Reconciliation.from_folder(spark, data_dir, flows), store, strict)
    return store


def recon_incoming_eft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile incoming transfers, net of reversals, against the processor; return the stored detail."""
    return build_reconciled_store(
        spark, data_dir, [DEFAULT_BANK.incoming_eft()]
    ).detail.read()


def recon_incoming_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile incoming payments, net of reversals, against the bank's records; return the stored detail."""
    return build_reconciled_store(
        spark, data_dir, [DEFAULT_BANK.incoming_payments()]
    ).detail.read()


def recon_internal_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the processor's internal payments against the bank's records; return the stored detail."""
    return build_reconciled_store(
        spark, data_dir, [DEFAULT_BANK.internal_payments()]
    ).detail.read()


def recon_outgoing_eft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile outgoing transfers, excluding tests and reversals, against the processor; return the stored detail."""
    return build_reconciled_store(
        spark, data_dir, [DEFAULT_BANK.outgoing_eft()]
    ).detail.read()


def recon_all_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile all four flows on all staged dates in one plan; return the stored detail."""
    return build_reconciled_store(spark, data_dir).detail.read()


def recon_custom_flow(
    spark: SparkSession, data_dir: str, flow: Flow = OTHER_PRODUCTS
) -> DataFrame:
    """Reconcile a flow defined only by configuration, by default the products that no standard flow covers."""
    return build_reconciled_store(spark, data_dir, [flow], strict=False).detail.read()


def recon_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the control totals and outcomes per flow, date and status."""
    store = Store.scratch(spark)
    store_summary(Reconciliation.from_folder(spark, data_dir), store)
    return store.summary.read()


def rerun_reloaded_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the staged history, then rerun the dates that new files overwrite; return the stored summary.

    Both runs read their test traces from the store's index, so the rerun scans only the dates it loaded.
    """
    store, feeds = restore_history(spark, data_dir)
    indexed_traces = build_reconciliation_from_store(store, dates=()).screens
    store_results(
        replace(
            Reconciliation.from_folder(spark, data_dir), known_screens=indexed_traces
        ),
        store,
    )
    reload_and_rerun(store, feeds)
    return store.summary.read()
