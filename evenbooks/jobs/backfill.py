"""End-to-end jobs from feed files to reports: a date-range backfill or a single daily close."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenbooks.errors import ReconciliationError
from evenbooks.functions.amounts import coalesce_zero, sum_amounts
from evenbooks.functions.report_names import OVERALL_REPORT
from evenbooks.functions.times import date_range
from evenbooks.jobs.loading import load_dates, require_files, restore_history
from evenbooks.jobs.reconcile import ResultRowCounts, reconcile_dates
from evenbooks.jobs.reporting import consolidate_reports, export_reports, read_typed
from evenbooks.plans.flows import STANDARD_FLOWS, Flow
from evenbooks.schema import DATE, DETAIL_SCHEMA, FLOW
from evenbooks.sources.archive import DeliveryArchive
from evenbooks.sources.feeds import FeedFolder
from evenbooks.sources.reports import ReportFolder
from evenbooks.sources.scratch import create_scratch_folder
from evenbooks.sources.store import Store

log = logging.getLogger(__name__)

DEFAULT_START = date(2025, 10, 1)
DEFAULT_END = date(2025, 10, 31)


@dataclass
class RunReport:
    """Run metrics: rows staged per table, result rows written, and rows exported per daily report."""

    staged: dict[str, int] = field(default_factory=dict)
    written: ResultRowCounts = ResultRowCounts(0, 0)
    exported: dict[str, int] = field(default_factory=dict)
    consolidated: list[str] = field(default_factory=list)


def run_backfill(
    store: Store,
    feeds: FeedFolder | None,
    reports: ReportFolder | None,
    start: date,
    end: date,
    *,
    reset: bool = False,
    load: bool = True,
    reconcile: bool = True,
    export: bool = True,
    flows: Sequence[Flow] = STANDARD_FLOWS,
) -> RunReport:
    """Run the enabled stages for the dates from ``start`` to ``end``.

    Each stage runs one set of Spark jobs over all the dates and fully overwrites them. The job is
    therefore idempotent: to resume an interrupted run, rerun it without a reset. ``feeds`` is
    required only for loading and ``reports`` only for exporting.
    """
    if (load and feeds is None) or (export and reports is None):
        raise ValueError("loading needs a feed folder, and exporting a report folder")
    dates = date_range(start, end)
    run_report = RunReport()
    if load:
        require_files(feeds, dates)
    if reset:
        store.reset()
    if load:
        run_report.staged = load_dates(store, feeds, dates)
    if reconcile:
        run_report.written = reconcile_dates(store, dates, flows)
    if export:
        run_report.exported = export_reports(store, reports, dates, flows)
        run_report.consolidated = consolidate_reports(reports)
    return run_report


def close_date(
    store: Store,
    feeds: FeedFolder,
    reports: ReportFolder,
    day: date,
    flows: Sequence[Flow] = STANDARD_FLOWS,
) -> RunReport:
    """Load, reconcile and export one business date. Other dates and the consolidated reports are unchanged."""
    return RunReport(
        staged=load_dates(store, feeds, [day]),
        written=reconcile_dates(store, [day], flows),
        exported=export_reports(store, reports, [day], flows),
    )


def count_stored_results(store: Store) -> DataFrame:
    """Return both result tables' row counts and the detail amount for each flow and date in the summary."""
    summary_counts = (
        store.summary.read()
        .groupBy(FLOW, DATE)
        .agg(F.count("*").alias("inserted_summary"))
    )
    detail_totals = (
        store.detail.read()
        .groupBy(FLOW, DATE)
        .agg(
            F.count("*").alias("inserted_detail"),
            F.count_if(F.col("status").contains("NOT MATCHED")).alias("unmatched_rows"),
            sum_amounts().alias("detail_amount"),
        )
    )
    joined = summary_counts.join(detail_totals, [FLOW, DATE], "left").fillna(
        0, ["inserted_detail", "unmatched_rows"]
    )
    amount = coalesce_zero("detail_amount").alias("detail_amount")
    return joined.select(
        FLOW, DATE, "inserted_detail", "inserted_summary", "unmatched_rows", amount
    )


def backfill_files_to_reports(
    spark: SparkSession,
    data_dir: str,
    start: date = DEFAULT_START,
    end: date = DEFAULT_END,
) -> DataFrame:
    """Backfill a date range from archived deliveries and return the rows of the overall report."""
    feeds = DeliveryArchive.from_folder(spark, data_dir).restore()
    reports = ReportFolder(spark, create_scratch_folder(spark, "reports"))
    run_backfill(Store.scratch(spark), feeds, reports, start, end, reset=True)
    return read_typed(
        reports.open(lambda name: name == OVERALL_REPORT), DETAIL_SCHEMA
    ).drop("file_name")


def daily_close(
    spark: SparkSession, data_dir: str, day: date = DEFAULT_END
) -> DataFrame:
    """Close one business date on top of the staged history and return its stored summary."""
    store, feeds = restore_history(spark, data_dir, f"is_current AND {DATE} = '{day}'")
    close_date(
        store, feeds, ReportFolder(spark, create_scratch_folder(spark, "reports")), day
    )
    return store.summary.read([day])


def resume_stopped_backfill(
    spark: SparkSession,
    data_dir: str,
    start: date = DEFAULT_START,
    end: date = DEFAULT_END,
) -> DataFrame:
    """Backfill the original deliveries, rerun with their corrections, and return the stored result counts."""
    archive = DeliveryArchive.from_folder(spark, data_dir)
    store = Store.scratch(spark)
    landing_dir = create_scratch_folder(spark, "feeds")
    try:
        run_backfill(
            store,
            archive.restore("is_first", landing_dir),
            None,
            start,
            end,
            reset=True,
            export=False,
        )
    except ReconciliationError as exc:
        log.warning("the first attempt stopped: %s", exc)
    run_backfill(
        store,
        archive.restore("is_current AND NOT is_first", landing_dir),
        None,
        start,
        end,
        export=False,
    )
    return count_stored_results(store)
