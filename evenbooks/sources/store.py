"""Staging and result tables stored as Parquet and partitioned by business date. Results are also partitioned by flow."""

import json
from collections.abc import Collection, Iterable
from datetime import date
from functools import partial
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from evenbooks.operators.placement import repartition_by_date
from evenbooks.schema import DATE, DETAIL_SCHEMA, FLOW, SUMMARY_SCHEMA, to_ddl
from evenbooks.session import (
    run_concurrently,
    create_local_df,
    clone_session,
    get_parallelism,
)
from evenbooks.sources.filesystem import (
    FileSystem,
    escape_pattern,
    map_files_concurrently,
    is_hidden,
)
from evenbooks.sources.ledgers import LEDGERS, Ledger
from evenbooks.sources.scratch import create_scratch_folder
from evenbooks.sources.tables import Tables

# Only the DataSource V2 Parquet reader can compute a count from file footers.
AGGREGATE_PUSHDOWN_SETTINGS = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}


class DatePartitionedTable:
    """A Parquet table updated by overwriting partitions: one per date, or per date and flow if ``per_flow`` is set.

    ``by`` is the date partition column. Set ``totals`` for aggregate tables with only a few
    rows per date; in other tables, one date may be too large for a single task.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: dict[str, str],
        by: str = DATE,
        totals: bool = False,
        per_flow: bool = False,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.by = by
        self._totals = totals
        self._partitioning = [by, FLOW] if per_flow else [by]

    def dates(self) -> set[date]:
        """Return the dates that have a partition, including empty partitions."""
        split_names = (
            entry.name.partition("=")
            for entry in FileSystem(self.spark, self.path).entries(self.path)
        )
        return {
            date.fromisoformat(value)
            for column, _, value in split_names
            if column == self.by
        }

    def read(self, dates: Iterable[date] | None = None) -> DataFrame:
        """Read the given dates (all by default) without listing the files of other partitions."""
        selected_dates = self.dates() if dates is None else self.dates() & set(dates)
        if not selected_dates:
            return self._no_rows()
        reader = self.spark.read.schema(to_ddl(self.schema)).option(
            "basePath", self.path
        )
        return reader.parquet(
            *(escape_pattern(self._partition(day)) for day in sorted(selected_dates))
        ).select(*self.schema)

    def partition_sizes(self, dates: Iterable[date] | None = None) -> DataFrame:
        """Count the rows of each non-empty partition on the given dates (all by default), reading only footers."""
        pushdown_table = DatePartitionedTable(
            clone_session(self.spark, AGGREGATE_PUSHDOWN_SETTINGS),
            self.path,
            self.schema,
            self.by,
        )
        return (
            pushdown_table.read(dates)
            .groupBy(*self._partitioning)
            .count()
            .filter("count > 0")
        )

    def replace(
        self,
        rows: DataFrame,
        dates: Collection[date] = (),
        flows: Collection[str] | None = None,
        clustered: bool = False,
    ) -> int:
        """Overwrite the partitions present in ``rows`` and those of ``dates``, and return the number of rows written.

        Partitions of ``dates`` that receive no rows are truncated, except those of flows not listed
        in ``flows``. Existing data is unchanged until all new files are complete. Input that is
        already ``clustered`` by date is written without a shuffle; other input is read twice.
        """
        existing_partitions = self._partitions_of(self.dates() & set(dates), flows)
        rows = rows.select(*self.schema)
        if self._totals:
            rows = rows.repartition(get_parallelism(self.spark), self.by)
        elif not clustered:
            rows = self._cluster(rows)
        # A new table skips dynamic overwrite, which would move its files a second time, one partition at a time.
        mode = (
            "overwrite"
            if FileSystem(self.spark, self.path).exists(self.path)
            else "errorifexists"
        )
        observation = Observation()
        (
            rows.observe(
                observation,
                F.count("*").alias("rows"),
                F.collect_set(self._partition_key()).alias("filled"),
            )
            .write.partitionBy(*self._partitioning)
            .option("partitionOverwriteMode", "dynamic")
            .parquet(self.path, mode=mode)
        )
        metrics = observation.get
        stale_keys = existing_partitions.keys() - set(metrics["filled"])
        run_concurrently(
            self.spark,
            [partial(self._empty, existing_partitions[key]) for key in stale_keys],
        )
        return metrics["rows"]

    def reset(self) -> None:
        """Recreate the table empty. Raise ``ValueError`` if its folder has visible entries other than partitions."""
        entries = FileSystem(self.spark, self.path).entries(self.path)
        if not all(
            is_hidden(entry.name) or entry.name.startswith(f"{self.by}=")
            for entry in entries
        ):
            raise ValueError(f"{self.path} is not a table partitioned by {self.by}")
        writer = (
            self._no_rows()
            .write.partitionBy(self.by)
            .option("partitionOverwriteMode", "static")
        )
        writer.parquet(self.path, mode="overwrite")

    def _cluster(self, rows: DataFrame) -> DataFrame:
        """Repartition by date, balanced by row count. Salting with the source partition id spreads duplicate rows."""
        row_counts = dict(rows.groupBy(self.by).count().collect())
        salted_df = rows.withColumn("_source", F.spark_partition_id())
        return repartition_by_date(
            salted_df, self.by, salted_df.columns, row_counts
        ).select(*rows.columns)

    def _partition_key(self) -> Column:
        return F.concat_ws("/", *self._partitioning)

    def _partitions_of(
        self, dates: Collection[date], flows: Collection[str] | None
    ) -> dict[str, str]:
        """Return the partition paths for the given stored dates and flows, keyed by :meth:`_partition_key`."""
        date_paths = {str(day): self._partition(day) for day in dates}
        if FLOW not in self._partitioning:
            return date_paths
        listings = map_files_concurrently(
            FileSystem(self.spark, self.path).entries, date_paths.values()
        )
        partition_paths = {}
        for day, entries in zip(date_paths, listings):
            for entry in entries:
                if not entry.is_folder and not is_hidden(entry.name):
                    raise ValueError(
                        f"{self.path} is not partitioned by flow; reconcile into a new store"
                    )
                flow = unquote(entry.name.removeprefix(f"{FLOW}="))
                if entry.is_folder and (flows is None or flow in flows):
                    partition_paths[f"{day}/{flow}"] = entry.path
        return partition_paths

    def _empty(self, folder: str) -> None:
        self._no_rows().drop(*self._partitioning).write.parquet(
            folder, mode="overwrite"
        )

    def _partition(self, day: date) -> str:
        return f"{self.path}/{self.by}={day}"

    def _no_rows(self) -> DataFrame:
        return create_local_df(self.spark, [], to_ddl(self.schema))


class Store:
    """The five staging tables, two result tables and quarantine table, stored under one folder.

    Staged rows loaded from a file also record their source ``file_name``.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.staging = {
            ledger.table: DatePartitionedTable(
                spark,
                f"{folder}/{ledger.table}",
                {**ledger.schema, "file_name": "string"},
            )
            for ledger in LEDGERS
        }
        self.detail = DatePartitionedTable(
            spark, f"{folder}/reconciliation_detail", DETAIL_SCHEMA, per_flow=True
        )
        self.summary = DatePartitionedTable(
            spark,
            f"{folder}/reconciliation_summary",
            SUMMARY_SCHEMA,
            totals=True,
            per_flow=True,
        )
        quarantine_schema = {
            "file_name": "string",
            "reason": "string",
            "line": "string",
            DATE: "date",
        }
        self.quarantine = DatePartitionedTable(
            spark, f"{folder}/quarantine", quarantine_schema
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Store":
        """Create an empty temporary store that lasts until the application exits."""
        return cls(spark, create_scratch_folder(spark, "store"))

    @property
    def tables(self) -> dict[str, DatePartitionedTable]:
        """The staging and result tables by name."""
        return {
            **self.staging,
            "reconciliation_detail": self.detail,
            "reconciliation_summary": self.summary,
        }

    @property
    def resequence(self) -> bool:
        """Whether unreversed originals are renumbered. Persisted in the store so that all jobs use the same setting."""
        fs = FileSystem(self.spark, self.folder)
        path = f"{self.folder}/rules.json"
        return fs.exists(path) and json.loads(fs.first_line(path))["resequence"]

    @resequence.setter
    def resequence(self, value: bool) -> None:
        FileSystem(self.spark, self.folder).write_line(
            f"{self.folder}/rules.json", json.dumps({"resequence": value})
        )

    def reset(self) -> None:
        """Recreate the staging and result tables empty, whether or not they exist."""
        run_concurrently(self.spark, [table.reset for table in self.tables.values()])

    def staged(self, dates: Collection[date] | None = None) -> dict[str, DataFrame]:
        """Read the current contents of the staging tables for the given dates (all by default)."""
        read_tasks = [partial(table.read, dates) for table in self.staging.values()]
        return dict(zip(self.staging, run_concurrently(self.spark, read_tasks)))

    def import_staging(
        self, tables: Tables, ledgers: Iterable[Ledger] = LEDGERS
    ) -> None:
        """Import external staging tables, overwriting the date partitions they contain."""
        run_concurrently(
            self.spark,
            [
                partial(self._import, ledger.table, tables[ledger.table])
                for ledger in ledgers
            ],
        )

    def _import(self, table_name: str, rows: DataFrame) -> None:
        self.staging[table_name].replace(
            rows.withColumn("file_name", F.lit(None).cast("string"))
        )
