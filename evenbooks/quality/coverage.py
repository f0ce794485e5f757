"""Routing coverage checks. Records that are not routed to any flow never appear in a reconciliation."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evenbooks.functions.amounts import sum_amounts
from evenbooks.plans.flows import (
    APPROVED_RESPONSE,
    DEFAULT_BANK,
    MESSAGE_TYPES,
    PAYMENT_PRODUCT,
    TRANSFER_PRODUCT,
    Bank,
)
from evenbooks.plans.normalize import normalize
from evenbooks.plans.routing import (
    first_flow_in_scope,
    group_routes_by_ledger,
    with_scope_columns,
)
from evenbooks.plans.screening import ScreenedTraces, sent_by_originator
from evenbooks.schema import DATE
from evenbooks.sources.ledgers import CLEARING_LOGS, EBRA, SCTEF, Ledger
from evenbooks.sources.tables import TableFolder, Tables, union_all


def find_excluded_test_rows(staging: Tables, bank: Bank = DEFAULT_BANK) -> DataFrame:
    """Return the outgoing originals and reversals that are excluded solely by the test-trace rule."""
    traces = ScreenedTraces.find(staging[EBRA.table], bank.screen)
    flow = bank.outgoing_eft()
    from_test_originator = F.coalesce(
        sent_by_originator(bank.screen), F.lit(False)
    ).alias("from_test_originator")
    columns = (
        "source",
        DATE,
        F.col("trace_id"),
        "amount",
        from_test_originator,
        F.col("first_test_date"),
    )
    excluded_dfs = []
    for side in (flow.primary, flow.reversal):
        in_scope_df = with_scope_columns(
            staging[side.ledger.table], side.ledger
        ).filter(side.scope)
        excluded_dfs.append(
            normalize(traces.flag(in_scope_df).filter("is_test"), side.ledger, *columns)
        )
    return union_all(excluded_dfs)


def _unrouted_reason(ledger: Ledger, bank: Bank) -> Column:
    is_incoming = F.expr(bank.incoming)
    is_known_product = F.coalesce(
        F.col("reference").isin(TRANSFER_PRODUCT, PAYMENT_PRODUCT), F.lit(False)
    )
    return (
        F.when(
            ~F.col("message_type").eqNullSafe(MESSAGE_TYPES[ledger]), "other_message"
        )
        .when(~F.col("response_code").eqNullSafe(APPROVED_RESPONSE), "not_approved")
        .when(F.isnull("destination_bank"), "no_bank")
        .when(is_incoming & ~is_known_product, "other_product")
        .when(~is_incoming & F.col("is_test"), "test_trace")
    )


def compute_route_totals(staging: Tables, bank: Bank = DEFAULT_BANK) -> DataFrame:
    """Aggregate row counts and amounts by source, date and route.

    ``route`` is a flow name or the first applicable exclusion reason, so a source's totals add up to
    its row count. ``wrong_bin`` is the fallback reason: a product sent to the wrong account type.
    """
    traces = ScreenedTraces.find(staging[EBRA.table], bank.screen)
    routes = group_routes_by_ledger(bank.flows())
    route = F.coalesce(first_flow_in_scope(routes[SCTEF]), F.lit("unknown_code"))
    routed_dfs = [
        normalize(
            staging[SCTEF.table], SCTEF, "source", DATE, route.alias("route"), "amount"
        )
    ]
    for ledger in CLEARING_LOGS:
        flagged_df = traces.flag(with_scope_columns(staging[ledger.table], ledger))
        route = F.coalesce(
            _unrouted_reason(ledger, bank),
            first_flow_in_scope(routes[ledger]),
            F.lit("wrong_bin"),
        )
        routed_dfs.append(
            normalize(
                flagged_df, ledger, "source", DATE, route.alias("route"), "amount"
            )
        )
    agg_exprs = (F.count("*").alias("total"), sum_amounts().alias("amount"))
    return union_all(routed_dfs).groupBy("source", DATE, "route").agg(*agg_exprs)


def excluded_test_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """List rows excluded by the test-trace rule, including customer transfers that only share a test trace id."""
    return find_excluded_test_rows(TableFolder(spark, data_dir))


def routing_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize all clearing and processor records by flow or exclusion reason."""
    return compute_route_totals(TableFolder(spark, data_dir))
