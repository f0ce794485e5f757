"""Matching rules that clear groups of breaks by comparing their summed amounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenbooks.functions.amounts import to_money, sum_amounts
from evenbooks.functions.identifiers import is_non_empty
from evenbooks.operators.matching import is_side
from evenbooks.operators.ordered import with_running_values
from evenbooks.operators.skew import skew_aware_join
from evenbooks.plans.flows import DEFAULT_BANK
from evenbooks.plans.reconciliation import Reconciliation
from evenbooks.schema import COUNTERPART, DATE, FLOW, MATCH_KEY, PRIMARY
from evenbooks.sources.scratch import materialize


def find_balanced_splits(runs: DataFrame) -> DataFrame:
    """Return the ids that have three or more breaks within a flow and date, with equal totals on both sides."""
    sides = (PRIMARY, COUNTERPART)
    size = F.col("size")
    totals_by_id = (
        runs.filter(is_non_empty("id") & F.isnotnull("amount"))
        .groupBy(FLOW, DATE, "id")
        .agg(
            *(
                F.sum(F.when(is_side(side), size)).alias(f"{side}_rows")
                for side in sides
            ),
            *(
                sum_amounts(to_money("amount") * size, is_side(side)).alias(
                    f"{side}_amount"
                )
                for side in sides
            ),
        )
    )
    balanced = totals_by_id.filter(
        "primary_rows + counterpart_rows >= 3 AND primary_amount = counterpart_amount"
    )
    return balanced.withColumnRenamed("primary_amount", "total_amount").drop(
        "counterpart_amount"
    )


def find_batched_postings(breaks: DataFrame) -> DataFrame:
    """Return counterpart breaks whose amount is the sum of the payer's two or more most recent primary breaks.

    Amounts are positive, so the payer's running total uniquely identifies each primary break. A
    batch must start at the running total minus the posting's amount, so a single equi-join
    finds batches of any length.
    """
    payer_key = [FLOW, DATE, "origin_account"]
    is_primary = is_side(PRIMARY)
    eligible = breaks.filter(
        is_non_empty("origin_account")
        & (F.col("amount") > 0)
        & F.isnotnull("event_time")
    )
    events = eligible.withColumns(
        {
            "is_posting": ~is_primary,
            "sent": F.when(is_primary, to_money("amount")),
            "transfers": is_primary.cast("int"),
            "transfer": F.when(is_primary, F.struct("id")),
        }
    )
    order_by = ["event_time", "is_posting", "id", "amount", "rn"]
    sum_cols = {"sent_before": "sent", "transfers_before": "transfers"}
    totals = materialize(
        with_running_values(
            materialize(events),
            payer_key,
            order_by,
            sum_cols,
            {"last_transfer": "transfer"},
        )
    )
    batch_starts = totals.filter(is_primary).selectExpr(
        *payer_key,
        "sent_before AS start",
        "transfers_before AS transfers_outside",
        "id AS first_id",
    )
    postings = totals.filter("is_posting AND sent_before >= amount").withColumn(
        "start", F.expr("sent_before - amount")
    )
    return (
        skew_aware_join(postings, batch_starts, [*payer_key, "start"], "inner")
        .withColumn("members", F.expr("transfers_before - transfers_outside"))
        .filter("members >= 2")
        .selectExpr(
            *MATCH_KEY,
            "rn",
            "origin_account",
            "members",
            "first_id",
            "last_transfer.id AS last_id",
        )
    )


def split_posting_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match transactions that one ledger splits into multiple records with the same id."""
    return find_balanced_splits(
        Reconciliation.from_folder(spark, data_dir).break_runs()
    )


def batched_posting_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify unmatched postings that batch several of a payer's transfers under a new id."""
    transfers = Reconciliation.from_folder(
        spark, data_dir, [DEFAULT_BANK.incoming_eft(), DEFAULT_BANK.outgoing_eft()]
    )
    return find_batched_postings(transfers.breaks("origin_account", "event_time"))
