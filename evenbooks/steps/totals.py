"""Queries for the intermediate steps that build the summary."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenbooks.jobs.reconcile import store_results
from evenbooks.operators.matching import is_approved
from evenbooks.plans import results
from evenbooks.plans.flows import STANDARD_FLOWS
from evenbooks.plans.reconciliation import Reconciliation
from evenbooks.schema import DATE, FLOW, MATCH_KEY
from evenbooks.session import create_local_df
from evenbooks.sources.store import Store


def summary_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the detail rows into counts and amounts by flow, date and status."""
    return results.compute_status_totals(
        Reconciliation.from_folder(spark, data_dir).detail()
    )


def control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and amount of each ledger's in-scope records and of the surviving originals."""
    stages = results.unpivot_stages(
        Reconciliation.from_folder(spark, data_dir).totals()
    )
    return results.build_summary_rows(
        stages.filter(~F.col("stage").isin(*results.OUTCOME_STAGES)), STANDARD_FLOWS
    )


def union_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per record and summary line it contributes to, so totals can be traced to their records."""
    stages = F.array(
        results.source_stage(),
        F.when(is_approved(), "survivors"),
        results.outcome_stage(),
    )
    exploded_df = (
        Reconciliation.from_folder(spark, data_dir)
        .rows()
        .withColumn("stage", F.explode(stages))
    )
    status = results.stage_to_status(STANDARD_FLOWS).alias("status")
    return exploded_df.select(*MATCH_KEY, "rn", status).dropna(subset="status")


def order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the summary in report order: by flow and date, with source totals before outcomes."""
    summary = Reconciliation.from_folder(spark, data_dir).summary()
    return summary.orderBy(FLOW, DATE, results.report_order(STANDARD_FLOWS))


def list_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flows that have at least one record, sorted by name."""
    return (
        Reconciliation.from_folder(spark, data_dir)
        .records()
        .select(FLOW)
        .distinct()
        .orderBy(FLOW)
    )


def write_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all results and return the row counts reported by the detail and summary writes."""
    counts = store_results(
        Reconciliation.from_folder(spark, data_dir), Store.scratch(spark)
    )
    return create_local_df(
        spark, [counts], "inserted_detail bigint, inserted_summary bigint"
    )
