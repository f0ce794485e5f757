"""File archives stored as two tables: one with a row per file and one with a row per line.

The file tables are catalogs that grow by a few rows a day regardless of transaction volume, so
they are safe to collect to the driver. Line data stays on the executors.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from evenbooks.functions.lines import is_blank, strip_carriage_return
from evenbooks.schema import DATE
from evenbooks.sources.feeds import (
    FeedFolder,
    with_feed_metadata,
    parse_feed_name,
    parse_lines,
)
from evenbooks.sources.ledgers import LEDGER_BY_FEED, LEDGERS
from evenbooks.sources.reports import ReportFolder
from evenbooks.sources.scratch import (
    broadcast_if_small,
    broadcast_by_known_size,
    create_scratch_folder,
)
from evenbooks.sources.tables import TableFolder, Tables
from evenbooks.sources.text_files import write_text_files


class DeliveryArchive:
    """Archive of all feed file deliveries. The latest delivery of each file name supersedes earlier ones."""

    def __init__(self, tables: Tables):
        self.files = tables["feed_files"]
        self.lines = tables["feed_lines"]
        self.spark = self.files.sparkSession

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> "DeliveryArchive":
        return cls(TableFolder(spark, data_dir))

    def deliveries(self) -> DataFrame:
        """Return all deliveries with feed metadata, ``is_first``, ``is_current`` and ``previous_delivery_id``."""
        file_window = Window.partitionBy("file_name").orderBy(
            "received_at", "delivery_id"
        )
        previous_id = F.lag("delivery_id").over(file_window)
        version_cols = {
            "previous_delivery_id": previous_id,
            "is_first": previous_id.isNull(),
            "is_current": F.lead("delivery_id").over(file_window).isNull(),
        }
        return with_feed_metadata(self.files.withColumns(version_cols))

    def records(self) -> DataFrame:
        """Return the non-blank lines of all deliveries, adding a ``line`` column with the line ending stripped."""
        return self.lines.withColumn(
            "line", strip_carriage_return(F.col("line_text"))
        ).filter(~is_blank(F.col("line")))

    def complete_dates(self) -> list[date]:
        """Return the business dates for which all seven feed files have been delivered."""
        counts_by_date = (
            self.deliveries()
            .filter("is_current AND feed IS NOT NULL")
            .groupBy(DATE)
            .count()
        )
        return sorted(
            day
            for day, file_count in counts_by_date.collect()
            if file_count == len(LEDGER_BY_FEED)
        )

    def staging_rows(self, dates: Sequence[date]) -> dict[str, DataFrame]:
        """Parse the current deliveries for ``dates`` into one DataFrame per staging table, without writing files."""
        current = self.deliveries().filter(
            F.col("is_current") & F.col(DATE).isin(list(dates))
        )
        lines = self.records().join(broadcast_if_small(current), "delivery_id")
        is_loadable = F.assert_true(
            F.isnull("fault"), F.concat(F.lit("unloadable feed file "), "file_name")
        ).isNull()
        parsed = {
            ledger: parse_lines(lines, ledger).filter(is_loadable) for ledger in LEDGERS
        }
        return {
            ledger.table: df.select(*ledger.schema) for ledger, df in parsed.items()
        }

    def restore(
        self, condition: Column | str = "is_current", folder: str | None = None
    ) -> FeedFolder:
        """Restore deliveries matching ``condition`` under their original names, by default to a scratch folder."""
        folder = folder or create_scratch_folder(self.spark, "feeds")
        self.write_out(self.deliveries().filter(condition), F.col("file_name"), folder)
        return FeedFolder(self.spark, folder)

    def write_out(self, deliveries: DataFrame, target: Column, folder: str) -> None:
        """Write each delivery's original contents to the path ``target``, relative to ``folder``."""
        files = deliveries.select(
            "delivery_id", "file_name", "header_line", target.alias("target")
        ).toArrow()
        headers = {
            file["target"]: _resolve_header(file["file_name"], file["header_line"])
            for file in files.to_pylist()
        }
        lines = self.lines.join(
            broadcast_by_known_size(self.spark.createDataFrame(files), len(files)),
            "delivery_id",
        )
        output_lines = lines.selectExpr(
            "target AS file_name", "line_id AS place", "line_text AS line"
        )
        write_text_files(output_lines, folder, headers.get, always=headers)


def _resolve_header(file_name: str, header_line: str) -> str | None:
    """Return the header to write, or None. Processor files always have one, even if empty; other feeds never do."""
    feed = parse_feed_name(file_name)
    if feed is None:
        return header_line or None
    return header_line if feed[0].layout.delimited else None


def restore_report_folder(spark: SparkSession, data_dir: str) -> ReportFolder:
    """Restore the reports archived in ``data_dir`` as files in a scratch folder."""
    tables = TableFolder(spark, data_dir)
    folder = create_scratch_folder(spark, "reports")
    files = tables["report_files"].toArrow()
    headers = {file["file_name"]: file["header_line"] for file in files.to_pylist()}
    non_empty_files = spark.createDataFrame(files).filter("header_line IS NOT NULL")
    lines = tables["report_lines"].join(
        broadcast_by_known_size(non_empty_files, len(files)), "report_id"
    )
    output_lines = lines.selectExpr(
        "file_name", "line_id AS place", "line_text AS line"
    )
    write_text_files(output_lines, folder, headers.get, always=headers)
    return ReportFolder(spark, folder)
