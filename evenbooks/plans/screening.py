"""Identify test traffic by the trace ids that the test originator has used."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenbooks.operators.skew import skew_aware_join
from evenbooks.plans.flows import Screen
from evenbooks.schema import DATE
from evenbooks.sources.scratch import inline_or_materialize


def sent_by_originator(screen: Screen) -> Column:
    """Return true for raw clearing rows that match the test originator's RUT, account and name."""
    return (
        (F.col("origin_rut") == screen.origin_rut)
        & (F.col("origin_account") == screen.origin_account)
        & (F.col("origin_name") == screen.origin_name)
    )


@dataclass(frozen=True)
class ScreenedTraces:
    """A lookup of the distinct test trace ids in a log of originals, computed once and reused."""

    screen: Screen
    traces: DataFrame

    @classmethod
    def find(cls, originals_df: DataFrame, screen: Screen) -> "ScreenedTraces":
        """Build the lookup by filtering a raw log of originals to the test originator's rows."""
        return cls.of(originals_df.filter(sent_by_originator(screen)), screen)

    @classmethod
    def of(cls, test_rows_df: DataFrame, screen: Screen) -> "ScreenedTraces":
        """Build the lookup from the ``trace_id`` and business date of known test originator rows."""
        keys = ["trace_id", DATE] if screen.same_day else ["trace_id"]
        return cls(
            screen,
            inline_or_materialize(
                test_rows_df.groupBy(*keys).agg(F.min(DATE).alias("first_test_date"))
            ),
        )

    @property
    def are_few(self) -> bool:
        """Whether the traces were small enough to inline, so that flagging can broadcast them and avoid a shuffle."""
        return self.traces.isLocal()

    def flag(self, staging_df: DataFrame, trace_col: str = "trace_id") -> DataFrame:
        """Add ``is_test`` and ``first_test_date`` to raw staging rows.

        Nulls follow SQL ``NOT IN`` semantics: a row passes only if its trace is known to differ from every
        test trace. A null trace is flagged if any test trace exists, and a null test trace flags every row.
        """
        join_keys = [trace_col, DATE] if self.screen.same_day else [trace_col]
        is_test = (
            F.isnotnull("first_test_date")
            | (F.isnull(trace_col) & self._in_force(self.traces))
            | self._in_force(self.traces.filter("trace_id IS NULL"))
        )
        lookup_df = self.traces.withColumnRenamed("trace_id", trace_col)
        joined_df = (
            staging_df.join(F.broadcast(lookup_df), join_keys, "left")
            if self.are_few
            else skew_aware_join(staging_df, lookup_df, join_keys)
        )
        return joined_df.withColumn("is_test", is_test)

    def _in_force(self, traces_df: DataFrame) -> Column:
        """Return true for business dates on which at least one of the given traces applies."""
        if self.screen.same_day:
            return F.col(DATE).isin(
                [day for (day,) in traces_df.select(DATE).distinct().collect()]
            )
        return F.lit(not traces_df.isEmpty())
