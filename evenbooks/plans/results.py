"""Build the two result tables: detail rows with their statuses, and summary totals per stage."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenbooks.functions.amounts import to_money
from evenbooks.operators.matching import (
    SIDE_COUNTS,
    count_by_side,
    has_outcome,
    is_side,
    partner_value,
    derive_outcome_counts,
)
from evenbooks.plans.flows import Flow, sql_text
from evenbooks.schema import (
    BREAK,
    COUNTERPART,
    DATE,
    DETAIL_SCHEMA,
    FLOW,
    MATCHED,
    PRIMARY,
)

OUTCOME_STAGES = ("matched", "counterpart_breaks", "primary_breaks")
STAGES = (
    "originals",
    "reversals",
    "cancelled",
    "orphans",
    "survivors",
    "postings",
    *OUTCOME_STAGES,
)


def _lookup_by_flow(cases: Iterable[tuple[str, str, str]], column: str) -> Column:
    """Build a CASE expression that maps flow and ``column`` to a SQL value, or null if no case matches."""
    branches = (
        f"WHEN {FLOW} = {sql_text(flow)} AND {column} = {sql_text(key)} THEN {value}"
        for flow, key, value in cases
    )
    return F.expr(f"CASE {' '.join(branches)} END")


def source_stage() -> Column:
    """Map a row's side to the stage that counts all records on that side."""
    return F.coalesce(
        *(F.when(is_side(side), stage) for stage, side in SIDE_COUNTS.items())
    )


def outcome_stage() -> Column:
    """Return a classified row's outcome stage, or null. A matched pair is counted once, on its primary row."""
    is_matched_primary = has_outcome(MATCHED) & is_side(PRIMARY)
    return F.when(has_outcome(BREAK), F.concat("side", F.lit("_breaks"))).when(
        is_matched_primary, "matched"
    )


def stage_to_status(flows: Sequence[Flow]) -> Column:
    """Map a row's ``stage`` to its flow's status label, or null if the flow does not report that stage."""
    cases = (
        (flow.name, stage, sql_text(status))
        for flow in flows
        for stage, status in flow.statuses.items()
    )
    return _lookup_by_flow(cases, "stage")


def status_to_stage(flows: Sequence[Flow]) -> Column:
    """Map a row's ``status`` back to its stage; the inverse of :func:`stage_to_status`."""
    cases = (
        (flow.name, status, sql_text(stage))
        for flow in flows
        for stage, status in flow.statuses.items()
    )
    return _lookup_by_flow(cases, "status")


def report_order(flows: Sequence[Flow]) -> Column:
    """Return the 1-based position of a summary row's ``status`` in its flow's report."""
    cases = (
        (flow.name, status, str(position))
        for flow in flows
        for position, status in enumerate(flow.statuses.values(), 1)
    )
    return _lookup_by_flow(cases, "status")


def counterpart_enrichment_fields(
    flows: Sequence[Flow], keys: Sequence[str]
) -> dict[str, Column]:
    """Build expressions that enrich matched rows with the counterpart fields configured for their flow.

    The rows must have been classified by ``keys``.
    """
    fields = {}
    for field in sorted({field for flow in flows for field in flow.borrowed}):
        should_enrich = F.col(FLOW).isin(
            [flow.name for flow in flows if field in flow.borrowed]
        ) & has_outcome(MATCHED)
        fields[field] = F.when(
            should_enrich, partner_value(field, COUNTERPART, keys)
        ).otherwise(F.col(field))
    return fields


def contributes_to_detail(flows: Sequence[Flow]) -> Column:
    """Return true for classified rows that appear in the detail table or are needed to enrich it."""
    uses_enrichment = F.col(FLOW).isin([flow.name for flow in flows if flow.borrowed])
    return F.col("outcome").isin(
        BREAK, F.when(is_side(PRIMARY) | uses_enrichment, MATCHED)
    )


def build_detail_rows(classified_df: DataFrame, flows: Sequence[Flow]) -> DataFrame:
    """Build one detail row per matched pair and per break."""
    return format_detail(
        classified_df.withColumn("stage", outcome_stage()).dropna(subset="stage"), flows
    )


def format_detail(outcomes_df: DataFrame, flows: Sequence[Flow]) -> DataFrame:
    """Project records with an outcome ``stage`` to the detail schema, nulling withheld fields on counterpart breaks."""
    output_columns = {"status": stage_to_status(flows)}
    for field in sorted({field for flow in flows for field in flow.withheld}):
        is_withheld = F.col(FLOW).isin(
            [flow.name for flow in flows if field in flow.withheld]
        )
        output_columns[field] = F.when(
            ~(is_withheld & (F.col("stage") == "counterpart_breaks")), F.col(field)
        )
    return outcomes_df.withColumns(output_columns).select(*DETAIL_SCHEMA)


def compute_stage_totals(
    records_df: DataFrame, scope: Sequence[str], resequence: bool = False
) -> DataFrame:
    """Match records on id and amount within each ``scope`` group and aggregate totals for every stage.

    Each of :data:`STAGES` produces a count and a ``<stage>_amount``, which is null if the stage has no
    amounts. ``unpriced`` and ``malformed`` count records without a usable amount. Keys with the same
    three per-side counts have the same outcomes, so they are pre-aggregated before outcomes are derived.
    """
    key_counts_df = count_by_side(
        records_df, [*scope, "id", "amount"], F.count_if("malformed").alias("malformed")
    )
    preaggregated_df = key_counts_df.groupBy(
        *scope,
        *SIDE_COUNTS,
        F.isnotnull("id").alias("has_id"),
        F.isnotnull("amount").alias("priced"),
    ).agg(
        F.count("*").alias("keys"),
        F.sum(to_money("amount")).alias("amount"),
        F.sum("malformed").alias("malformed"),
    )
    return (
        derive_outcome_counts(preaggregated_df, F.expr("has_id AND priced"), resequence)
        .groupBy(*scope)
        .agg(
            *(F.expr(f"sum({stage} * keys) AS {stage}") for stage in STAGES),
            *(
                F.expr(f"sum(nullif({stage}, 0) * amount) AS {stage}_amount")
                for stage in STAGES
            ),
            F.expr(
                "sum(IF(priced, 0, (originals + reversals + postings) * keys)) AS unpriced"
            ),
            F.sum("malformed").alias("malformed"),
        )
    )


def unpivot_stages(totals_df: DataFrame) -> DataFrame:
    """Unpivot daily :func:`compute_stage_totals` output into one row per non-empty ``stage``."""
    stack_args = ", ".join(f"'{stage}', {stage}, {stage}_amount" for stage in STAGES)
    return totals_df.selectExpr(
        FLOW, DATE, f"stack({len(STAGES)}, {stack_args}) AS (stage, total, amount)"
    ).filter("total > 0")


def compute_status_totals(detail_df: DataFrame) -> DataFrame:
    """Aggregate detail rows to the summary schema: count and amount per flow, date and status."""
    return detail_df.groupBy(FLOW, DATE, "status").agg(
        F.count("*").alias("total"), F.sum(to_money("amount")).alias("amount")
    )


def compute_outcome_totals(detail_df: DataFrame, flows: Sequence[Flow]) -> DataFrame:
    """Aggregate count and amount for each outcome and for ``survivors`` (matched pairs plus primary breaks)."""
    stage = status_to_stage(flows)
    stages = F.array_compact(
        F.array(stage, F.when(stage != "counterpart_breaks", "survivors"))
    )
    return (
        compute_status_totals(detail_df)
        .withColumn("stage", F.explode(stages))
        .groupBy(FLOW, DATE, "stage")
        .agg(F.sum("total").alias("total"), F.sum("amount").alias("amount"))
    )


def build_summary_rows(stage_totals_df: DataFrame, flows: Sequence[Flow]) -> DataFrame:
    """Project totals per flow, date and ``stage`` to the summary schema, dropping unreported stages."""
    summary_df = stage_totals_df.select(
        FLOW, DATE, stage_to_status(flows).alias("status"), "total", to_money("amount")
    )
    return summary_df.filter("status IS NOT NULL")
