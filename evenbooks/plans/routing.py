"""Route staged rows to flows, scanning each table once regardless of how many flows read it."""

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenbooks.plans.flows import Flow, Screen, Side, sql_text
from evenbooks.plans.normalize import standard_fields
from evenbooks.plans.screening import ScreenedTraces
from evenbooks.schema import DATE, FLOW, SIDES
from evenbooks.sources.ledgers import Ledger

PASSTHROUGH_FIELDS = (
    DATE,
    "amount",
    "malformed",
    "trace",
    "origin_account",
    "destination_account",
    "origin_rut",
    "destination_rut",
    "transaction_date",
    "transaction_time",
    "response_code",
)


class Route(NamedTuple):
    """A routing target: one side of a flow, with its role."""

    flow: str
    role: str
    side: Side


def group_routes_by_ledger(
    flows: Iterable[Flow], roles: Sequence[str] = SIDES
) -> dict[Ledger, list[Route]]:
    """Return the routes with the given roles, grouped by source ledger."""
    routes: dict[Ledger, list[Route]] = {}
    for flow in flows:
        for role, side in flow.sides.items():
            if role in roles:
                routes.setdefault(side.ledger, []).append(Route(flow.name, role, side))
    return routes


def with_scope_columns(staging_df: DataFrame, ledger: Ledger) -> DataFrame:
    """Add ``bin``, the only derived column that scope predicates may reference."""
    return staging_df.withColumn("bin", standard_fields(ledger.layout)["bin"])


def first_flow_in_scope(routes: Sequence[Route]) -> Column:
    """Return the first flow whose scope predicate matches a staging row, or null. Screening is not applied."""
    return F.coalesce(
        *(F.when(F.expr(route.side.scope), route.flow) for route in routes)
    )


def apply_routes(
    staging_df: DataFrame,
    routes: Sequence[Route],
    screens: Mapping[Screen, ScreenedTraces],
) -> DataFrame:
    """Explode staged rows into one raw row per matching route, tagged with flow and ``side``.

    A route's test traffic is filtered out only if ``screens`` contains the traces for its screen.
    """
    ledger = routes[0].side.ledger
    tag_exprs = (
        f"IF({route.side.scope}, named_struct('_route', {index}, '{FLOW}', {sql_text(route.flow)}, "
        f"'side', '{route.role}'), NULL)"
        for index, route in enumerate(routes)
    )
    routed_df = (
        with_scope_columns(staging_df, ledger)
        .filter(" OR ".join(f"({route.side.scope})" for route in routes))
        .selectExpr("*", f"inline(array({', '.join(tag_exprs)}))")
        .filter("_route IS NOT NULL")
    )
    for screen, traces in screens.items():
        if screened_indices := [
            index for index, route in enumerate(routes) if route.side.screen == screen
        ]:
            routed_df = _exclude_test_rows(
                routed_df,
                F.col("_route").isin(screened_indices),
                traces,
                ledger.layout.id_field,
            )
    return routed_df


def _exclude_test_rows(
    routed_df: DataFrame, is_screened: Column, traces: ScreenedTraces, trace_col: str
) -> DataFrame:
    """Drop test rows from screened routes. If the join needs a shuffle, rows from other routes bypass it."""
    if traces.are_few:
        return (
            traces.flag(routed_df, trace_col)
            .filter(~(is_screened & F.col("is_test")))
            .drop("is_test", "first_test_date")
        )
    non_test_df = (
        traces.flag(routed_df.filter(is_screened), trace_col)
        .filter("NOT is_test")
        .select(*routed_df.columns)
    )
    return routed_df.filter(~is_screened).unionByName(non_test_df)


def build_flow_records(
    staging_df: DataFrame,
    routes: Sequence[Route],
    screens: Mapping[Screen, ScreenedTraces],
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Normalize a ledger's in-scope rows to standard transactions, retaining the raw columns in ``extra_cols``."""
    fields = standard_fields(routes[0].side.ledger.layout)
    route_position = F.col("_route") + 1
    id_exprs = (fields["short_id" if route.side.short_id else "id"] for route in routes)
    bank_exprs = (
        F.expr(route.side.other_bank or "CAST(NULL AS string)") for route in routes
    )
    return apply_routes(staging_df, routes, screens).select(
        FLOW,
        "side",
        F.elt(route_position, *id_exprs).alias("id"),
        F.elt(route_position, *bank_exprs).alias("other_bank"),
        *(fields[name].alias(name) for name in PASSTHROUGH_FIELDS),
        *extra_cols,
    )
