"""What-if analysis of how a reload or a rule change would affect results. Stored data is not modified."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenbooks.functions.times import to_year_month
from evenbooks.plans.flows import (
    APPROVED_RESPONSE,
    DEFAULT_BANK,
    STANDARD_FLOWS,
    Bank,
    Flow,
    build_clearing_side,
    sql_in_predicate,
)
from evenbooks.plans.reconciliation import Reconciliation
from evenbooks.plans.results import OUTCOME_STAGES, stage_to_status
from evenbooks.schema import COUNTERPART, DATE, FLOW, MATCH_KEY
from evenbooks.session import create_local_df
from evenbooks.sources.archive import DeliveryArchive
from evenbooks.sources.ledgers import EBRV
from evenbooks.sources.tables import TableFolder, Tables, union_all


def diff_restated_results(
    before: Tables,
    after: Tables,
    reloaded_dates: Collection[date],
    flows: Sequence[Flow] = STANDARD_FLOWS,
) -> DataFrame:
    """Return the detail row counts, by status, id and amount, that a reload changes on previously staged dates.

    Only flows that filter out test traces can change outside the reloaded dates, so all other
    flows are compared on the reloaded dates only.
    """
    dates = Reconciliation(before, flows).business_dates()
    date_predicate = (
        sql_in_predicate(DATE, map(str, reloaded_dates)) if reloaded_dates else "false"
    )
    scoped_flows = [
        flow if flow.screens else flow.narrowed(date_predicate) for flow in flows
    ]
    outcomes = union_all(
        Reconciliation(staging, scoped_flows, dates)
        .keys()
        .withColumn("is_after", F.lit(is_after))
        for is_after, staging in ((False, before), (True, after))
    ).unpivot([*MATCH_KEY, "is_after"], list(OUTCOME_STAGES), "stage", "rows")
    return (
        outcomes.filter("rows > 0")
        .groupBy(*MATCH_KEY, "stage")
        .agg(
            F.expr("sum(IF(is_after, 0, rows)) AS rows_before"),
            F.expr("sum(IF(is_after, rows, 0)) AS rows_after"),
        )
        .filter("rows_before <> rows_after")
        .select(
            FLOW,
            DATE,
            stage_to_status(flows).alias("status"),
            "id",
            "amount",
            "rows_before",
            "rows_after",
        )
    )


def build_rule_change_scenarios(bank: Bank = DEFAULT_BANK) -> dict[str, list[Flow]]:
    """Return the modified flows for three scenarios, each removing a known quirk of the standard flows.

    The scenarios count outgoing reversals regardless of BIN, apply a test trace only on its own
    date, and exclude the bank's declined records.
    """
    outgoing_flow = bank.outgoing_eft()
    any_bin_reversal = replace(
        outgoing_flow.reversal, scope=build_clearing_side(EBRV, bank.outgoing).scope
    )
    approved_predicate = f"response_code = '{APPROVED_RESPONSE}'"
    payment_flows = (bank.incoming_payments(), bank.internal_payments())
    return {
        "any_bin_reversals": [replace(outgoing_flow, reversal=any_bin_reversal)],
        "same_day_test_traces": [
            replace(bank, screen=replace(bank.screen, same_day=True)).outgoing_eft()
        ],
        "approved_bank_records": [
            flow.narrowed(approved_predicate, [COUNTERPART]) for flow in payment_flows
        ],
    }


def compute_scenario_impact(
    baseline: Reconciliation, scenarios: Mapping[str, Sequence[Flow]]
) -> DataFrame:
    """Compute monthly outcomes under each scenario and their change from the baseline.

    A scenario's flows override the baseline flows of the same name. Each distinct flow version
    is reconciled once, and all versions share a single scan and shuffle.
    """
    version_ids: dict[Flow, str] = {}
    mapping_rows = []
    for scenario, overrides in scenarios.items():
        proposed_flows = {
            flow.name: flow for flow in (*baseline.flows, *overrides)
        }.values()
        for is_proposed, flows in ((False, baseline.flows), (True, proposed_flows)):
            for flow in flows:
                version = version_ids.setdefault(flow, str(len(version_ids)))
                mapping_rows.append((version, scenario, flow.name, is_proposed))
    totals = replace(
        baseline,
        flows=[replace(flow, name=version) for flow, version in version_ids.items()],
    ).totals()
    mapping_df = create_local_df(
        totals.sparkSession,
        mapping_rows,
        f"version string, scenario string, {FLOW} string, proposed boolean",
    )
    outcomes = ("matched", "primary_breaks", "counterpart_breaks")
    return (
        totals.withColumnRenamed(FLOW, "version")
        .join(F.broadcast(mapping_df), "version")
        .groupBy("scenario", FLOW, to_year_month(DATE).alias("month"))
        .agg(
            *(
                F.expr(f"sum(IF(proposed, {stage}, 0)) AS {stage}")
                for stage in outcomes
            ),
            *(
                F.expr(f"sum(IF(proposed, {stage}, -{stage})) AS {stage}_change")
                for stage in outcomes
            ),
        )
    )


def restatement_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which reported results would change if the archive's complete dates were loaded."""
    before = TableFolder(spark, data_dir)
    archive = DeliveryArchive(before)
    reloaded_dates = archive.complete_dates()
    not_reloaded = ~F.col(DATE).isin(reloaded_dates)
    after = {
        name: before[name].filter(not_reloaded).unionByName(new_df)
        for name, new_df in archive.staging_rows(reloaded_dates).items()
    }
    return diff_restated_results(before, after, reloaded_dates)


def rule_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full history under three proposed rule changes, and report the impact on matches and breaks."""
    return compute_scenario_impact(
        Reconciliation.from_folder(spark, data_dir), build_rule_change_scenarios()
    )
