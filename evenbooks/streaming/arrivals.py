"""History of streamed staging rows, partitioned so that a micro-batch reads only the data it affects.

``rows``
    All records, partitioned by business date and ``part`` (source table and batch id, such as ``ebra_raw-7``).
``tests``
    The trace ids used by a test originator.
``traces``
    An index from trace id to the dates with records that a screen could exclude, hash-bucketed and sorted.

Partition paths include the batch id, so a retried batch overwrites its previous attempt.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from evenbooks.plans.flows import Flow, Screen, get_screens
from evenbooks.plans.routing import group_routes_by_ledger, apply_routes
from evenbooks.plans.screening import ScreenedTraces, sent_by_originator
from evenbooks.schema import DATE, to_ddl
from evenbooks.session import run_concurrently
from evenbooks.sources.filesystem import FileSystem, escape_pattern
from evenbooks.sources.ledgers import EBRA, LEDGERS
from evenbooks.sources.scratch import inline_or_materialize
from evenbooks.sources.tables import Tables, union_all

NUM_TRACE_BUCKETS = 16
# Maximum number of new trace ids to push down as an IN filter, which lets the index scan skip row groups.
MAX_LISTED_TRACES = 1_000

_ROW_SCHEMA = {
    "part": "string",
    **{name: dtype for ledger in LEDGERS for name, dtype in ledger.schema.items()},
}
_TEST_SCHEMA = {
    DATE: "date",
    **dict.fromkeys(
        ("trace_id", "origin_rut", "origin_account", "origin_name"), "string"
    ),
}
_TRACE_SCHEMA = {"trace_id": "string", DATE: "date"}


def _trace_bucket() -> Column:
    return F.pmod(F.hash("trace_id"), F.lit(NUM_TRACE_BUCKETS)).alias("bucket")


def _split_by_table(df: DataFrame) -> Tables:
    """Split stored rows into staging tables, each of which scans only its own partitions."""
    part = F.coalesce(
        "part",
        F.raise_error("the history is not kept by table; stream into a new store"),
    )
    table = F.substring_index(part, "-", 1)
    return {
        ledger.table: df.filter(table == ledger.table).select(*ledger.schema)
        for ledger in LEDGERS
    }


@dataclass(frozen=True)
class ArrivalStore:
    spark: SparkSession
    folder: str
    flows: Sequence[Flow]

    def add(self, batch_df: DataFrame, batch_id: int) -> set[date]:
        """Store and index a batch of rows tagged with ``table_name``, and return its business dates."""
        dates = self._store(batch_df, batch_id)
        if dates and (screens := get_screens(self.flows)):
            staging = _split_by_table(
                self._rows(dates).filter(F.col("part").endswith(f"-{batch_id}"))
            )
            is_test_originator = F.array_contains(
                F.array(*map(sent_by_originator, screens)), True
            )
            tests_df = (
                staging[EBRA.table]
                .filter(is_test_originator)
                .select(*_TEST_SCHEMA)
                .distinct()
            )
            traces_df = (
                self._screened_traces(staging).distinct().select("*", _trace_bucket())
            )
            write_index = partial(self._index, batch_id=batch_id)
            run_concurrently(
                self.spark,
                [
                    partial(write_index, "tests", tests_df, []),
                    partial(write_index, "traces", traces_df, ["bucket"]),
                ],
            )
        return dates

    def staging(self, dates: Collection[date]) -> Tables:
        """Return the staging tables for the given dates, without listing other dates' partitions."""
        return _split_by_table(self._rows(dates))

    def test_traces(self, screen: Screen, until: int) -> ScreenedTraces:
        """Return the test traces as of batch ``until``, inclusive."""
        return ScreenedTraces.find(
            self._read("tests", _TEST_SCHEMA, [""]).filter(F.col("batch") <= until),
            screen,
        )

    def newly_screened_dates(self, current: ScreenedTraces, batch_id: int) -> set[date]:
        """Return the dates with rows from earlier batches that passed the screen before this batch but now fail it."""
        if batch_id == 0 or current.screen.same_day:
            return set()
        previous = self.test_traces(current.screen, until=batch_id - 1)
        new_traces_df = inline_or_materialize(
            current.traces.join(
                previous.traces,
                current.traces.trace_id.eqNullSafe(previous.traces.trace_id),
                "left_anti",
            )
        )
        if not (
            new_traces := new_traces_df.select("trace_id", _trace_bucket()).take(
                MAX_LISTED_TRACES + 1
            )
        ):
            return set()
        # A null test trace excludes every row, and the first test trace also excludes rows with no trace id.
        if (
            len(new_traces) > MAX_LISTED_TRACES
            or previous.traces.isEmpty()
            or any(row.trace_id is None for row in new_traces)
        ):
            index_df = self._read("traces", _TRACE_SCHEMA, [""])
        else:
            index_df = self._read(
                "traces", _TRACE_SCHEMA, {f"bucket={row.bucket}" for row in new_traces}
            )
            index_df = index_df.filter(
                F.col("trace_id").isin([row.trace_id for row in new_traces])
            )
        passed_df = (
            previous.flag(index_df.filter(F.col("batch") < batch_id))
            .filter("NOT is_test")
            .select(*_TRACE_SCHEMA)
        )
        return {
            day
            for (day,) in current.flag(passed_df)
            .filter("is_test")
            .select(DATE)
            .distinct()
            .collect()
        }

    def _screened_traces(self, staging: Tables) -> DataFrame:
        trace_dfs = []
        for ledger, routes in group_routes_by_ledger(self.flows).items():
            if screened_routes := [route for route in routes if route.side.screen]:
                in_scope_df = apply_routes(
                    staging[ledger.table], screened_routes, screens={}
                )
                trace_dfs.append(
                    in_scope_df.select(
                        F.col(ledger.layout.id_field).alias("trace_id"), DATE
                    )
                )
        return union_all(trace_dfs)

    def _store(self, batch_df: DataFrame, batch_id: int) -> set[date]:
        """Write a batch to the history and collect its dates in one pass. The struct preserves null dates."""
        observation = Observation()
        observed_df = batch_df.hint("rebalance", DATE).observe(
            observation, F.collect_set(F.struct(DATE)).alias("dates")
        )
        part = F.concat("table_name", F.lit(f"-{batch_id}"))
        self._write(
            "rows",
            observed_df.withColumn("part", part).drop("table_name"),
            [DATE, "part"],
        )
        return {day for (day,) in observation.get["dates"]}

    def _index(
        self,
        table: str,
        entries_df: DataFrame,
        partition_cols: Sequence[str],
        batch_id: int,
    ) -> None:
        rebalanced_df = entries_df.hint("rebalance", *partition_cols).withColumn(
            "batch", F.lit(batch_id)
        )
        self._write(table, rebalanced_df, [*partition_cols, "batch"], "trace_id")

    def _write(
        self, table: str, df: DataFrame, partition_cols: Sequence[str], *sort_cols: str
    ) -> None:
        writer = df.sortWithinPartitions(*partition_cols, *sort_cols).write.partitionBy(
            *partition_cols
        )
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            f"{self.folder}/{table}", mode="overwrite"
        )

    def _rows(self, dates: Collection[date]) -> DataFrame:
        return self._read(
            "rows", _ROW_SCHEMA, [f"{DATE}={day}" for day in sorted(dates)]
        )

    def _read(
        self, table: str, schema: dict[str, str], subfolders: Collection[str]
    ) -> DataFrame:
        root = f"{self.folder}/{table}"
        paths = filter(
            FileSystem(self.spark, root).exists,
            (f"{root}/{subfolder}" for subfolder in subfolders),
        )
        reader = self.spark.read.schema(to_ddl({**schema, "batch": "bigint"}))
        if not (paths := list(map(escape_pattern, paths))):
            return reader.parquet()
        return reader.option("basePath", root).parquet(*paths)
