"""Reconciliation of flows over staging tables, with views at the grain each job needs."""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evenbooks.operators import matching
from evenbooks.operators.matching import has_outcome, is_side
from evenbooks.operators.placement import TASK_COLUMN, repartition_by_date
from evenbooks.operators.skew import hot_keys, split_by_keys
from evenbooks.plans import results
from evenbooks.plans.census import RecordStats, compute_record_stats
from evenbooks.plans.flows import STANDARD_FLOWS, Flow, Screen, get_screens
from evenbooks.plans.normalize import with_event_time
from evenbooks.plans.routing import build_flow_records, group_routes_by_ledger
from evenbooks.plans.screening import ScreenedTraces
from evenbooks.schema import (
    BREAK,
    COUNTERPART,
    DATE,
    DETAIL_SCHEMA,
    FLOW,
    MATCH_KEY,
    MATCHED,
    PRIMARY,
    ROW_KEY,
    SIDES,
)
from evenbooks.session import run_concurrently, get_parallelism
from evenbooks.sources.ledgers import EBRA, Ledger
from evenbooks.sources.tables import TableFolder, Tables, union_all

# The match key with its most selective column first, so Spark can sort on prefixes. The key determines the partition ID.
WINDOW_KEY = ("id", "amount", DATE, FLOW, TASK_COLUMN)
# IDs from the same date share a prefix, so partitions with few dates sort first on one integer that packs date, flow and key hash.
_SORT_PREFIX = "_place"
# The same sort order, expressed so that a write partitioned by date and flow needs no extra sort.
_PARTITIONED_WINDOW_KEY = (DATE, FLOW, _SORT_PREFIX, "id", "amount", TASK_COLUMN)
# A record with the detail fields is twice as wide as its key alone, and its task buffers it in two sorts at once.
_RECORD_WEIGHT = 4

# Records that share a match key are numbered in this order.
TIE_BREAK_COLUMNS = (
    "transaction_date",
    "transaction_time",
    "origin_account",
    "destination_account",
    "origin_rut",
    "destination_rut",
    "other_bank",
    "response_code",
)
DETAIL_FIELDS = tuple(name for name in TIE_BREAK_COLUMNS if name in DETAIL_SCHEMA)


def partner(side: str, name: str) -> Column:
    """Return a field of the record on ``side`` that matches or cancels this record, or null if there is none."""
    return matching.partner_value(name, side, WINDOW_KEY)


def _get_tie_break_columns(fields: Sequence[str]) -> Sequence[str]:
    """Return the tie-break columns up to and including the last requested field.

    Later columns cannot affect the result, so they do not need to be read or shuffled.
    """
    indices = (
        TIE_BREAK_COLUMNS.index("transaction_time" if name == "event_time" else name)
        for name in fields
    )
    return TIE_BREAK_COLUMNS[: max(indices, default=-1) + 1]


def _build_sort_prefix(flows: Sequence[Flow]) -> Column:
    epoch_day = F.unix_date(DATE).cast("bigint")
    flow_index = F.array_position(
        F.lit(sorted(flow.name for flow in flows)), F.col(FLOW)
    )
    return (
        F.shiftleft(epoch_day, 40)
        + F.shiftleft(flow_index, 32)
        + F.hash("id", "amount")
    )


@dataclass(frozen=True)
class Reconciliation:
    """Reconciles all ``flows`` on all ``dates`` (every staged date if None) in a single Spark plan.

    Count-based views (:meth:`keys`, :meth:`break_runs`, :meth:`totals`,
    :meth:`summary`) are aggregations and are cheaper. Record-level views
    (:meth:`rows`, :meth:`breaks`, :meth:`pairs`, :meth:`detail`) require a sort and include
    only the requested fields. All views treat a malformed amount as null.
    """

    staging: Tables
    flows: Sequence[Flow] = STANDARD_FLOWS
    dates: Collection[date] | None = None
    resequence: bool = False
    known_screens: Mapping[Screen, ScreenedTraces] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if len({flow.name for flow in self.flows}) < max(len(self.flows), 1):
            raise ValueError(
                "a reconciliation needs at least one flow, each with its own name"
            )

    @classmethod
    def from_folder(
        cls, spark: SparkSession, data_dir: str, flows: Sequence[Flow] = STANDARD_FLOWS
    ) -> "Reconciliation":
        """Create a reconciliation over the Parquet staging tables in ``data_dir``."""
        return cls(TableFolder(spark, data_dir), flows)

    def only(self, predicate: Callable[[Flow], bool]) -> "Reconciliation":
        """Return a copy restricted to the flows that satisfy ``predicate``, so that only their tables are read."""
        return replace(self, flows=[flow for flow in self.flows if predicate(flow)])

    @property
    def spark(self) -> SparkSession:
        return self.staging[self.flows[0].primary.ledger.table].sparkSession

    @cached_property
    def screens(self) -> Mapping[Screen, ScreenedTraces]:
        """The test trace IDs per screen. Unless given in ``known_screens``, they come from all staged dates, regardless of ``dates``."""
        missing_screens = get_screens(self.flows) - self.known_screens.keys()
        traces_by_screen = {
            screen: ScreenedTraces.find(self.staging[EBRA.table], screen)
            for screen in missing_screens
        }
        return {**self.known_screens, **traces_by_screen}

    def staged(self, ledger: Ledger) -> DataFrame:
        """Return a ledger's raw rows for the reconciled dates."""
        df = self.staging[ledger.table]
        return (
            df if self.dates is None else df.filter(F.col(DATE).isin(list(self.dates)))
        )

    def business_dates(self) -> set[date]:
        """Return the dates that this reconciliation covers, whether or not they have in-scope records."""
        if self.dates is not None:
            return set(self.dates)
        dates_df = union_all(
            self.staged(ledger).select(DATE)
            for ledger in group_routes_by_ledger(self.flows)
        )
        return {day for (day,) in dates_df.distinct().collect()}

    def date_span(
        self, sides: Sequence[str] = SIDES
    ) -> tuple[date | None, date | None]:
        """Return the first and last dates that have in-scope records."""
        return tuple(self.records(sides).agg(F.min(DATE), F.max(DATE)).first())

    def records(
        self, sides: Sequence[str] = SIDES, keep: Sequence[str] = ()
    ) -> DataFrame:
        """Return every in-scope record as a standard transaction with its flow and side, without a shuffle.

        ``keep`` lists staging columns to pass through.
        """
        if (cache_key := (tuple(sides), tuple(keep))) not in self._record_plans:
            self._record_plans[cache_key] = union_all(
                build_flow_records(self.staged(ledger), routes, self.screens, keep)
                for ledger, routes in group_routes_by_ledger(self.flows, sides).items()
            )
        return self._record_plans[cache_key]

    @cached_property
    def _record_plans(self) -> dict[tuple, DataFrame]:
        return {}

    @cached_property
    def census(self) -> RecordStats:
        """The control totals, row counts per date and hot keys, computed in a single scan."""
        return compute_record_stats(self.records())

    def keys(self, sides: Sequence[str] = SIDES) -> DataFrame:
        """Return one row per match key, with its record count for each outcome."""
        counts_df = matching.count_by_side(self.records(sides), MATCH_KEY)
        return matching.derive_outcome_counts(
            counts_df, matching.all_not_null(("id", "amount")), self.resequence
        )

    def break_runs(self) -> DataFrame:
        """Return the breaks as runs of consecutive occurrence numbers."""
        return matching.break_runs(self.keys()).select(
            *MATCH_KEY, "side", "first_rn", "size"
        )

    def totals(self) -> DataFrame:
        """Return one row per flow and date, with the count and amount of every stage."""
        return results.compute_stage_totals(
            self.records(), (FLOW, DATE), self.resequence
        )

    def summary(self) -> DataFrame:
        """Build the summary table: control totals and outcomes per flow, date and status."""
        return results.build_summary_rows(
            results.unpivot_stages(self.totals()), self.flows
        )

    def rows(
        self,
        *fields: str,
        sides: Sequence[str] = SIDES,
        extend: dict[str, Column] | None = None,
        clustered: bool = False,
        needed: Column | None = None,
    ) -> DataFrame:
        """Return every record with its ``rn``, ``outcome`` and the requested ``fields``.

        ``fields`` may include any of :data:`TIE_BREAK_COLUMNS` and ``event_time``.
        The columns in ``extend`` are added while a key's records are still co-located, so they can
        use :func:`partner` without another shuffle. If ``clustered``, the matching shuffle also
        partitions the rows by date, ready for writing. The ``needed`` predicate filters the
        classified rows before ``extend`` is evaluated.
        """
        order, extend = _get_tie_break_columns(fields), extend or {}

        def project_output(classified_df: DataFrame) -> DataFrame:
            filtered_df = (
                classified_df if needed is None else classified_df.filter(needed)
            )
            enriched_df = (
                with_event_time(filtered_df) if "event_time" in fields else filtered_df
            )
            return enriched_df.withColumns(extend).select(
                *dict.fromkeys((*ROW_KEY, "outcome", *fields, *extend))
            )

        def cluster_by_date(df: DataFrame, *hash_cols: str) -> DataFrame:
            partitioned_df = repartition_by_date(
                df, DATE, hash_cols, self.census.date_sizes, _RECORD_WEIGHT
            )
            return partitioned_df.withColumn(
                _SORT_PREFIX, _build_sort_prefix(self.flows)
            )

        if clustered:
            records_df = self.records(sides)
            hot_keys_df = self.census.hot_keys
        else:
            records_df, hot_keys_df = run_concurrently(
                self.spark,
                [partial(self.records, sides), partial(self._hot_keys, sides)],
            )
        records_df = records_df.withColumn(TASK_COLUMN, F.lit(0))
        regular_df, skewed_df = (
            (records_df, None)
            if hot_keys_df is None
            else split_by_keys(records_df, hot_keys_df)
        )
        regular_df, window_keys = (
            (cluster_by_date(regular_df, "id", "amount"), (_SORT_PREFIX, *WINDOW_KEY))
            if clustered
            else (regular_df, WINDOW_KEY)
        )
        result_df = project_output(
            matching.classify_regular_keys(
                regular_df, window_keys, order, self.resequence
            )
        )
        if skewed_df is None:
            return result_df
        skewed_df = matching.classify_hot_keys(
            skewed_df, WINDOW_KEY, order, self.resequence
        )
        if clustered:
            skewed_df = cluster_by_date(skewed_df, "id", "amount", "link")
        elif extend:
            skewed_df = skewed_df.repartition(
                get_parallelism(self.spark), *MATCH_KEY, "link"
            )
        return result_df.unionByName(project_output(skewed_df))

    def breaks(self, *fields: str) -> DataFrame:
        """Return the unmatched records."""
        return self.rows(*fields).filter(has_outcome(BREAK)).drop("outcome")

    def pairs(self, *fields: str) -> DataFrame:
        """Return one row per match, with the primary's ``rn`` and each field as ``primary_<name>`` and ``counterpart_<name>``."""
        counterpart_cols = {
            f"counterpart_{name}": partner(COUNTERPART, name) for name in fields
        }
        matched_df = self.rows(*fields, extend=counterpart_cols).filter(
            has_outcome(MATCHED) & is_side(PRIMARY)
        )
        return matched_df.withColumnsRenamed(
            {name: f"primary_{name}" for name in fields}
        ).drop("side", "outcome")

    def detail(self, clustered: bool = False) -> DataFrame:
        """Build the detail table: one row per matched pair and per unmatched record."""
        enrichment_cols = results.counterpart_enrichment_fields(
            self.flows, _PARTITIONED_WINDOW_KEY if clustered else WINDOW_KEY
        )
        classified_df = self.rows(
            *DETAIL_FIELDS,
            extend=enrichment_cols,
            clustered=clustered,
            needed=results.contributes_to_detail(self.flows),
        )
        return results.build_detail_rows(classified_df, self.flows)

    def _hot_keys(self, sides: Sequence[str]) -> DataFrame | None:
        """Detect hot match keys. The sample includes test traffic, so it does not have to wait for the test trace lookup."""
        ledger_routes = group_routes_by_ledger(self.flows, sides).items()
        unscreened_df = union_all(
            build_flow_records(self.staged(ledger), routes, screens={})
            for ledger, routes in ledger_routes
        )
        return hot_keys(unscreened_df, MATCH_KEY)
