"""Matching implemented as explicit joins on the match key and occurrence number.

The daily job computes all outcomes with one window. These views compute each outcome separately
with conventional joins, which makes them an independent cross-check. The occurrence number is part
of every join key, so no join fans out and a hot key is spread across all tasks.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from evenbooks.operators.matching import all_not_null, classify, is_side
from evenbooks.plans.flows import DEFAULT_BANK, STANDARD_FLOWS
from evenbooks.plans.reconciliation import DETAIL_FIELDS, Reconciliation
from evenbooks.plans.results import format_detail
from evenbooks.schema import COUNTERPART, DATE, FLOW, PRIMARY, REVERSAL, ROW_KEY, SIDES
from evenbooks.sources.scratch import materialize
from evenbooks.sources.tables import union_all

# The match key with its most selective column first, so Spark can sort using prefix comparisons.
SORT_KEY = ["id", "amount", DATE, FLOW]
NUMBERED_KEY = [*SORT_KEY, "rn"]


def get_numbered_records(reconciliation: Reconciliation) -> DataFrame:
    """Return every in-scope record with its occurrence number within its side and match key."""
    return classify(reconciliation.records(), SORT_KEY, DETAIL_FIELDS).select(
        *ROW_KEY, *DETAIL_FIELDS
    )


@dataclass(frozen=True)
class RankedJoins:
    """Joins between the numbered originals, reversals and counterpart records."""

    numbered: DataFrame

    @classmethod
    def of(cls, reconciliation: Reconciliation, stored: bool = True) -> "RankedJoins":
        """Number the records and materialize them if ``stored``. :meth:`breaks` reads them once, so does not need it."""
        numbered_df = get_numbered_records(reconciliation)
        return cls(materialize(numbered_df) if stored else numbered_df)

    @property
    def survivors(self) -> DataFrame:
        return _anti_join(self._side(PRIMARY), self._side(REVERSAL))

    @property
    def postings(self) -> DataFrame:
        return self._side(COUNTERPART)

    def matched(self, *counterpart_fields: str) -> DataFrame:
        """Return matched pairs, taking ``counterpart_fields`` from the counterpart and the rest from the primary."""
        matched_df = self.survivors.drop(*counterpart_fields).join(
            self.postings.select(*NUMBERED_KEY, *counterpart_fields), NUMBERED_KEY
        )
        return matched_df.select(*self.survivors.columns)

    def primary_breaks(self) -> DataFrame:
        return _anti_join(self.survivors, self.postings)

    def counterpart_breaks(self) -> DataFrame:
        return _anti_join(self.postings, self.survivors)

    def breaks(self) -> DataFrame:
        """Return primary and counterpart breaks, distinguished by ``stage``.

        One window over the numbered key compares all three sides. Each key has at most one record per side,
        and numbering has already co-located them, which avoids another shuffle for each anti join.
        As in a join, a key containing a null never matches.
        """
        presence_flags = {
            side: F.bool_or(is_side(side)).over(Window.partitionBy(NUMBERED_KEY))
            for side in SIDES
        }
        has_unreversed_primary = F.col(PRIMARY) & ~F.col(REVERSAL)
        is_unmatched = F.when(
            is_side(PRIMARY), has_unreversed_primary & ~F.col(COUNTERPART)
        ).when(is_side(COUNTERPART), ~has_unreversed_primary)
        is_break = F.when(all_not_null(NUMBERED_KEY), is_unmatched).otherwise(
            ~is_side(REVERSAL)
        )
        breaks_df = self.numbered.withColumns(presence_flags).filter(is_break)
        return breaks_df.withColumn("stage", F.concat("side", F.lit("_breaks"))).drop(
            "side", *SIDES
        )

    def _side(self, side: str) -> DataFrame:
        return self.numbered.filter(is_side(side)).drop("side")


def _anti_join(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    return left_df.join(right_df, NUMBERED_KEY, "left_anti").select(*left_df.columns)


def sequence_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the records that share an id and amount, so that they can be matched one-to-one."""
    return get_numbered_records(Reconciliation.from_folder(spark, data_dir))


def match_one_to_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unreversed originals that have a counterpart with the same key and occurrence number."""
    return RankedJoins.of(Reconciliation.from_folder(spark, data_dir)).matched()


def match_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return matched internal payments, enriched with the payer's tax id, which only the bank's record contains."""
    flow = DEFAULT_BANK.internal_payments()
    return RankedJoins.of(Reconciliation.from_folder(spark, data_dir, [flow])).matched(
        *flow.borrowed
    )


def breaks_primary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unreversed originals that have no counterpart."""
    return RankedJoins.of(Reconciliation.from_folder(spark, data_dir)).primary_breaks()


def breaks_counterpart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counterpart records that have no unreversed original."""
    return RankedJoins.of(
        Reconciliation.from_folder(spark, data_dir)
    ).counterpart_breaks()


def union_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the matches and both kinds of break into the detail table, with the fields that each flow reports."""
    joins = RankedJoins.of(Reconciliation.from_folder(spark, data_dir))
    flows_by_counterpart_fields: dict[tuple[str, ...], list[str]] = {}
    for flow in STANDARD_FLOWS:
        flows_by_counterpart_fields.setdefault(flow.borrowed, []).append(flow.name)
    matched_df = union_all(
        joins.matched(*fields).filter(F.col(FLOW).isin(names))
        for fields, names in flows_by_counterpart_fields.items()
    )
    return format_detail(
        matched_df.withColumn("stage", F.lit("matched")).unionByName(joins.breaks()),
        STANDARD_FLOWS,
    )


def label_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format both kinds of break as detail rows, with their status and without the fields their flow suppresses."""
    joins = RankedJoins.of(Reconciliation.from_folder(spark, data_dir), stored=False)
    return format_detail(joins.breaks(), STANDARD_FLOWS)
