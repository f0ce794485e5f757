"""Input tables in a single folder, stored as ``<name>.parquet`` or, in the store layout, as ``<name>``."""

from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from evenbooks.schema import to_ddl
from evenbooks.sources.filesystem import FileSystem
from evenbooks.sources.ledgers import LEDGERS, Ledger

Tables = Mapping[str, DataFrame]

TABLE_SCHEMAS = {
    **{ledger.table: to_ddl(ledger.schema) for ledger in LEDGERS},
    "feed_files": "delivery_id bigint, file_name string, received_at timestamp_ntz, header_line string",
    "feed_lines": "line_id bigint, delivery_id bigint, line_text string",
    "report_files": "report_id bigint, file_name string, header_line string",
    "report_lines": "line_id bigint, report_id bigint, line_text string",
}


class TableFolder(dict[str, DataFrame]):
    """A mapping of table names to DataFrames. Tables load lazily, so only the ones a job reads need to exist."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__()
        self.spark = spark
        self.folder = folder
        self._fs = FileSystem(spark, folder)

    def __missing__(self, name: str) -> DataFrame:
        path = f"{self.folder}/{name}"
        if not self._fs.exists(path):
            path += ".parquet"
        self[name] = self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)
        return self[name]


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates. With ``fill_missing``, missing columns become null."""
    return reduce(lambda acc, df: acc.unionByName(df, fill_missing), dfs)


def union_ledgers(
    staging: Tables,
    project: Callable[[DataFrame, Ledger], DataFrame],
    ledgers: Iterable[Ledger] = LEDGERS,
) -> DataFrame:
    """Project each ledger's staging table to a common schema and union the results."""
    return union_all(project(staging[ledger.table], ledger) for ledger in ledgers)
