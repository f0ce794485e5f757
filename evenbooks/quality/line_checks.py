"""Validate delivered lines against their layouts and quarantine the invalid ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenbooks.functions.amounts import is_malformed
from evenbooks.operators.ordered import with_running_values
from evenbooks.schema import to_ddl
from evenbooks.sources.archive import DeliveryArchive
from evenbooks.sources.feeds import with_parsed_fields
from evenbooks.sources.filesystem import FileSystem
from evenbooks.sources.ledgers import LEDGER_BY_FEED, LAYOUTS, Layout
from evenbooks.sources.scratch import broadcast_if_small, create_scratch_folder
from evenbooks.sources.tables import union_all

QUARANTINE_SCHEMA = {
    "line_id": "bigint",
    "delivery_id": "bigint",
    "file_name": "string",
    "line_no": "bigint",
    "reason": "string",
    "line_text": "string",
}


def _validate_lines(lines: DataFrame, layout: Layout) -> DataFrame:
    """Return the invalid lines for one layout, with the first failed check as ``reason``."""
    length = F.length("line")
    amount = F.col(layout.amount_field)
    if layout.delimited:
        format_error = F.col("fault")
    else:
        format_error = F.when(length < sum(layout.widths), "short_line").when(
            length > sum(layout.widths), "long_line"
        )
    field_error = (
        F.when(F.isnull(layout.id_field), "missing_id")
        .when(amount.isNull(), "missing_amount")
        .when(is_malformed(amount), "malformed_amount")
    )
    layout_lines_df = lines.filter(
        F.col("feed").isin(
            [feed for feed, ledger in LEDGER_BY_FEED.items() if ledger.layout == layout]
        )
    )
    # Drop valid lines with explode: a filter would make Spark re-parse each line for every check.
    reason = F.explode(
        F.array_compact(F.array(F.coalesce(format_error, field_error)))
    ).alias("reason")
    header_lines = F.lit(int(layout.delimited)).alias("header_lines")
    parsed_df = with_parsed_fields(layout_lines_df, layout)
    return parsed_df.select(
        "line_id", "delivery_id", "file_name", "line_text", reason, header_lines
    )


def find_invalid_lines(archive: DeliveryArchive) -> DataFrame:
    """Return the invalid lines from all feed deliveries, each with its first error and line number.

    Only line ids are sorted to compute the line numbers.
    """
    lines_df = archive.records().join(
        broadcast_if_small(archive.deliveries()), "delivery_id"
    )
    invalid_df = union_all(_validate_lines(lines_df, layout) for layout in LAYOUTS)
    line_ids_df = archive.lines.select("delivery_id", "line_id", F.lit(1).alias("one"))
    offsets_df = with_running_values(
        line_ids_df, ["delivery_id"], ["line_id"], {"lines_before": "one"}
    ).select("line_id", "lines_before")
    numbered_df = invalid_df.join(offsets_df, "line_id").withColumn(
        "line_no", F.expr("header_lines + lines_before + 1")
    )
    return numbered_df.select(*QUARANTINE_SCHEMA)


def quarantine_lines(archive: DeliveryArchive, table: str) -> DataFrame:
    """Append invalid lines not already in the quarantine table at path ``table``, and return the full table."""
    FileSystem(archive.spark, table).make_folder(table)
    reader = archive.spark.read.schema(to_ddl(QUARANTINE_SCHEMA))
    find_invalid_lines(archive).join(
        reader.parquet(table), "line_id", "left_anti"
    ).write.parquet(table, mode="append")
    return reader.parquet(table)


def feed_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every invalid delivered line with its line number and rejection reason."""
    return quarantine_lines(
        DeliveryArchive.from_folder(spark, data_dir),
        create_scratch_folder(spark, "quarantine"),
    )
