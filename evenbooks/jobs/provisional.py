"""Provisional reconciliation of files that a strict run would reject."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenbooks.functions.amounts import to_money
from evenbooks.jobs.reconcile import ResultRowCounts, store_results
from evenbooks.plans.flows import STANDARD_FLOWS, Flow
from evenbooks.plans.normalize import standard_fields
from evenbooks.plans.reconciliation import Reconciliation
from evenbooks.schema import DATE, FLOW
from evenbooks.session import run_concurrently
from evenbooks.sources.archive import DeliveryArchive
from evenbooks.sources.feeds import FeedFolder
from evenbooks.sources.ledgers import LEDGERS, SCTEF, Ledger
from evenbooks.sources.scratch import materialize
from evenbooks.sources.store import Store

QUARANTINED = "QUARANTINED"


def reconcile_provisionally(
    store: Store,
    feeds: FeedFolder,
    dates: Sequence[date],
    flows: Sequence[Flow] = STANDARD_FLOWS,
) -> ResultRowCounts:
    """Reconcile the available files and quarantine invalid records. The staging tables are not modified.

    A missing file is treated as empty. Unloadable lines and in-scope records with a malformed
    amount are written to the quarantine table; the summary counts the latter as ``QUARANTINED``.
    """

    def read_ledger(ledger: Ledger) -> DataFrame:
        lines = feeds.read(ledger, dates).withColumn(
            "set_aside", standard_fields(ledger.layout)["malformed"]
        )
        invalid_line = F.when(
            F.col("set_aside") | F.isnotnull("fault"), F.col("line")
        ).alias("line")
        return materialize(
            lines.select(
                *ledger.schema, "file_name", "fault", "set_aside", invalid_line
            )
        )

    parsed = dict(
        zip(
            LEDGERS,
            run_concurrently(
                store.spark, [partial(read_ledger, ledger) for ledger in LEDGERS]
            ),
        )
    )
    staging = {
        ledger.table: df.filter("fault IS NULL") for ledger, df in parsed.items()
    }
    unloadable = (
        parsed[SCTEF]
        .filter("fault IS NOT NULL")
        .selectExpr("file_name", "line", DATE, "fault AS reason")
    )
    invalid_recon = Reconciliation(
        staging, [flow.narrowed("set_aside") for flow in flows]
    )
    malformed = materialize(
        invalid_recon.records(keep=("file_name", "line")).select(
            FLOW, DATE, "file_name", "line"
        )
    )
    quarantine_df = unloadable.unionByName(
        malformed.drop(FLOW).withColumn("reason", F.lit("malformed_amount"))
    )
    malformed_counts = malformed.groupBy(FLOW, DATE).agg(F.count("*").alias("total"))
    quarantine_summary = malformed_counts.withColumns(
        {"status": F.lit(QUARANTINED), "amount": to_money(F.lit(None))}
    )

    valid_recon = Reconciliation(
        staging,
        [flow.narrowed("NOT set_aside") for flow in flows],
        dates,
        store.resequence,
    )
    write_results = partial(
        store_results, valid_recon, store, more_summary=quarantine_summary
    )
    counts, _ = run_concurrently(
        store.spark,
        [write_results, partial(store.quarantine.replace, quarantine_df, dates)],
    )
    return counts


def recon_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the original delivery of every archived file and return the provisional summary."""
    store = Store.scratch(spark)
    feeds = DeliveryArchive.from_folder(spark, data_dir).restore("is_first")
    reconcile_provisionally(store, feeds, feeds.dates())
    return store.summary.read()
