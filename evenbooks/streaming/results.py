"""Incrementally update the detail and summary tables as records arrive late and out of order.

A late record can change other records' row numbers, and a late test trace can exclude records
on any date. Streaming aggregations cannot express either, so each micro-batch is added to a stored
history and the affected dates are recomputed with the batch plan. Records on other dates are not read.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from evenbooks.jobs.reconcile import store_results
from evenbooks.plans.flows import STANDARD_FLOWS, Flow, get_screens
from evenbooks.plans.reconciliation import Reconciliation
from evenbooks.sources.ledgers import LEDGERS
from evenbooks.sources.scratch import scratch_scope
from evenbooks.sources.store import Store
from evenbooks.sources.tables import TableFolder, Tables, union_all
from evenbooks.streaming.arrivals import ArrivalStore
from evenbooks.streaming.replay import replay_staging


def keep_results_current(
    streams: Tables,
    checkpoint: str,
    store: Store,
    flows: Sequence[Flow] = STANDARD_FLOWS,
) -> DataStreamWriter:
    """Refresh the store's result tables after each micro-batch of the five staging streams.

    Malformed amounts are treated as null and do not fail the stream.
    """
    tagged_streams = (
        streams[ledger.table].withColumn("table_name", F.lit(ledger.table))
        for ledger in LEDGERS
    )
    arrivals = union_all(tagged_streams, fill_missing=True)
    return arrivals.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        _ResultRefreshSink(store, flows)
    )


@dataclass(frozen=True)
class _ResultRefreshSink:
    store: Store
    flows: Sequence[Flow]

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        """Rerun all flows for the batch's dates, and screened flows for dates where a new test trace excludes a row."""
        store = self.store
        arrivals = ArrivalStore(
            self.store.spark, f"{self.store.folder}/arrivals", self.flows
        )
        with scratch_scope(store.spark):
            batch_dates = arrivals.add(batch, batch_id)
            traces_by_screen = {
                screen: arrivals.test_traces(screen, until=batch_id)
                for screen in get_screens(self.flows)
            }
            reruns = [(self.flows, batch_dates)]
            for screen, current_traces in traces_by_screen.items():
                screened_flows = [flow for flow in self.flows if screen in flow.screens]
                reruns.append(
                    (
                        screened_flows,
                        arrivals.newly_screened_dates(current_traces, batch_id)
                        - batch_dates,
                    )
                )
            for flows, dates in reruns:
                if dates:
                    reconciliation = Reconciliation(
                        arrivals.staging(dates),
                        flows,
                        dates,
                        store.resequence,
                        traces_by_screen,
                    )
                    store_results(reconciliation, store, strict=False)


def stream_recon_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the staging tables into the result tables of all four flows, and return the final summary."""
    store = Store.scratch(spark)
    replay_staging(
        TableFolder(spark, data_dir),
        LEDGERS,
        partial(keep_results_current, store=store),
    )
    return store.summary.read()
