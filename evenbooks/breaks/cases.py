"""Clustering of related breaks into cases, and transaction history by id."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evenbooks.functions.amounts import to_money, sum_amounts
from evenbooks.functions.identifiers import is_non_empty
from evenbooks.operators.components import connected_components
from evenbooks.operators.matching import SIDE_COUNTS, is_side
from evenbooks.operators.skew import skew_aware_join
from evenbooks.plans.reconciliation import Reconciliation
from evenbooks.schema import DATE, FLOW, PRIMARY, ROW_KEY
from evenbooks.sources.scratch import materialize, create_scratch_folder


def _composite_key(kind: str, *columns: str) -> Column:
    """Build a string key that is equal for two rows if and only if ``kind`` and all ``columns`` are equal."""
    return F.to_json(
        F.array(F.lit(kind), *(F.col(name).cast("string") for name in columns))
    )


def cluster_breaks(breaks: DataFrame) -> DataFrame:
    """Assign each break to a case: the connected component of breaks linked by shared ids or payments.

    Ids and payments are the graph's nodes, and each break is an edge between its id and its
    payment. An id with many breaks is therefore a single node, avoiding a quadratic number of edges.
    """
    id_key = F.when(is_non_empty("id"), _composite_key("id", FLOW, "id"))
    has_payment_key = is_non_empty("origin_account") & F.isnotnull("amount")
    payment_key = F.when(
        has_payment_key, _composite_key("payment", DATE, "origin_account", "amount")
    )
    node = F.coalesce(id_key, payment_key, _composite_key("break", *ROW_KEY))
    edges = materialize(
        breaks.select(*ROW_KEY, node.alias("node"), payment_key.alias("other"))
    )
    labeled_edges = skew_aware_join(edges, connected_components(edges), ["node"])
    members = materialize(
        labeled_edges.select(*ROW_KEY, F.coalesce("component", "node").alias("case_id"))
    )
    cases = members.groupBy("case_id").agg(
        F.count("*").alias("case_size"),
        F.min(DATE).alias("case_first_date"),
        sum_amounts(
            F.when(is_side(PRIMARY), to_money("amount")).otherwise(-to_money("amount"))
        ).alias("case_net_amount"),
    )
    return skew_aware_join(members, cases, ["case_id"]).select(*ROW_KEY, *cases.columns)


def build_id_histories(reconciliation: Reconciliation) -> DataFrame:
    """Return one row per flow and id with its date range, record counts per side, breaks and net difference."""
    net_difference = to_money("amount") * F.expr("originals - reversals - postings")
    return (
        reconciliation.keys()
        .filter(is_non_empty("id"))
        .groupBy(FLOW, "id")
        .agg(
            F.min(DATE).alias("first_date"),
            F.max(DATE).alias("last_date"),
            *(F.sum(count_col).alias(count_col) for count_col in SIDE_COUNTS),
            F.expr("sum(primary_breaks + counterpart_breaks)").alias("breaks"),
            F.count_distinct(F.when(F.col("originals") > 0, F.col(DATE))).alias(
                "original_dates"
            ),
            sum_amounts(net_difference).alias("net_difference"),
        )
    )


def write_id_histories(reconciliation: Reconciliation, table: str) -> DataFrame:
    """Write :func:`build_id_histories` to a new path, sorting each file by id so lookups benefit from data skipping."""
    histories = build_id_histories(reconciliation)
    histories.sortWithinPartitions("id").write.parquet(table)
    return histories.sparkSession.read.schema(histories.schema).parquet(table)


def break_case_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster related breaks across dates, ids and amounts into cases that one person can investigate."""
    return cluster_breaks(
        Reconciliation.from_folder(spark, data_dir).breaks("origin_account")
    )


def trace_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the lookup table of every transaction id's history."""
    return write_id_histories(
        Reconciliation.from_folder(spark, data_dir),
        f"{create_scratch_folder(spark, 'ids')}/histories",
    )
