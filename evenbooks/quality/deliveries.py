"""File-level delivery checks: missing files, duplicate content and redelivery diffs."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from evenbooks.functions.amounts import to_money
from evenbooks.functions.times import explode_date_range
from evenbooks.schema import DATE
from evenbooks.sources.archive import DeliveryArchive
from evenbooks.sources.ledgers import LEDGER_BY_FEED
from evenbooks.sources.scratch import broadcast_if_small


def build_delivery_calendar(archive: DeliveryArchive) -> DataFrame:
    """Return the state of each of the seven feed files for every day from the first to the last delivered date.

    ``received_at`` and ``record_count`` come from the current delivery. An ``empty`` file does not
    make its date incomplete.
    """
    deliveries_df = archive.deliveries().filter("feed IS NOT NULL")
    record_counts_df = (
        archive.records().groupBy("delivery_id").agg(F.count("*").alias("records"))
    )
    is_current = F.col("is_current")
    files_df = (
        deliveries_df.join(record_counts_df, "delivery_id", "left")
        .groupBy(DATE, "feed")
        .agg(
            F.count("*").alias("deliveries"),
            F.max(F.when(is_current, F.col("received_at"))).alias("received_at"),
            F.max(F.when(is_current, F.coalesce("records", F.lit(0)))).alias(
                "record_count"
            ),
        )
    )
    date_range_df = deliveries_df.agg(
        F.min(DATE).alias("first"), F.max(DATE).alias("last")
    )
    dates_df = date_range_df.select(
        explode_date_range(F.col("first"), F.col("last")).alias(DATE)
    )
    expected_df = dates_df.withColumn("feed", F.explode(F.lit(list(LEDGER_BY_FEED))))
    file_state = (
        F.when(F.isnull("record_count"), "missing")
        .when(F.col("record_count") == 0, "empty")
        .otherwise("present")
    )
    is_complete = F.bool_and(F.isnotnull("record_count")).over(Window.partitionBy(DATE))
    calendar_df = expected_df.join(files_df, [DATE, "feed"], "left").fillna(
        0, ["deliveries"]
    )
    return calendar_df.withColumns(
        {"file_state": file_state, "date_complete": is_complete}
    )


def find_duplicate_deliveries(archive: DeliveryArchive) -> DataFrame:
    """Return deliveries with the same lines as an earlier delivery, ignoring line order.

    Content is fingerprinted by its line count and two independent sums of 64-bit line hashes. The sums
    are order-independent and sensitive to repeated lines, and only these aggregates are shuffled.
    """
    digests = {
        f"digest_{seed}": F.sum(to_money(F.xxhash64(F.lit(seed), "line")))
        for seed in (1, 2)
    }
    fingerprints_df = (
        archive.records()
        .groupBy("delivery_id")
        .agg(
            F.count("*").alias("record_count"),
            *(digest.alias(name) for name, digest in digests.items()),
        )
    )
    fingerprint_window = Window.partitionBy("record_count", *digests).orderBy(
        "received_at", "delivery_id"
    )
    return (
        fingerprints_df.join(archive.files, "delivery_id")
        .select(
            "delivery_id",
            "file_name",
            F.first("delivery_id").over(fingerprint_window).alias("first_delivery_id"),
            F.first("file_name").over(fingerprint_window).alias("first_file_name"),
            "record_count",
        )
        .filter("delivery_id <> first_delivery_id")
        .withColumn("same_name", F.expr("file_name = first_file_name"))
    )


def diff_redeliveries(archive: DeliveryArchive) -> DataFrame:
    """Return lines whose occurrence count differs between a redelivery and the delivery it replaces."""
    comparison_cols = ["delivery_id", "file_name", "previous_delivery_id"]
    versions_df = (
        archive.deliveries()
        .filter("NOT is_first")
        .select(
            *comparison_cols,
            F.explode(F.array("previous_delivery_id", "delivery_id")).alias("member"),
        )
    )
    lines_df = archive.records().selectExpr(
        "delivery_id AS member", "line AS line_text"
    )
    is_new = F.expr("member = delivery_id")
    return (
        lines_df.join(broadcast_if_small(versions_df), "member")
        .groupBy("delivery_id", "line_text", "file_name", "previous_delivery_id")
        .agg(
            F.count_if(~is_new).alias("count_before"),
            F.count_if(is_new).alias("count_after"),
        )
        .filter("count_before <> count_after")
    )


def feed_calendar_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which feed files are missing, empty or redelivered before a run."""
    return build_delivery_calendar(DeliveryArchive.from_folder(spark, data_dir))


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect content that was delivered before, such as yesterday's file under today's name."""
    return find_duplicate_deliveries(DeliveryArchive.from_folder(spark, data_dir))


def redelivery_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which records each corrected file added or removed."""
    return diff_redeliveries(DeliveryArchive.from_folder(spark, data_dir))
