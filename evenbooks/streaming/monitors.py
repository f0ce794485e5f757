"""Streaming views of the ledgers: open items, hourly traffic, replayed messages and reversal links.

These queries use no watermark, because records that arrive weeks late must still be included.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from evenbooks.functions.amounts import sum_amounts, integer_divide
from evenbooks.functions.identifiers import is_non_empty
from evenbooks.functions.times import (
    epoch_seconds,
    hour_start,
    minutes_between,
    parse_compact_date,
)
from evenbooks.operators.matching import (
    SIDE_COUNTS,
    count_by_side,
    derive_outcome_counts,
)
from evenbooks.plans.flows import (
    APPROVED_RESPONSE,
    DEFAULT_BANK,
    ORIGINAL_MESSAGE,
    STANDARD_FLOWS,
    Bank,
    Flow,
    approved_messages,
)
from evenbooks.plans.normalize import normalize
from evenbooks.plans.reconciliation import Reconciliation
from evenbooks.schema import DATE, FLOW, MATCH_KEY, MONEY_TYPE, to_ddl
from evenbooks.sources.ledgers import CLEARING_LOGS, EBRA, EBRV, LEDGERS, Ledger
from evenbooks.sources.scratch import create_scratch_folder
from evenbooks.sources.store import DatePartitionedTable
from evenbooks.sources.tables import TableFolder, Tables
from evenbooks.streaming.replay import replay_staging
from evenbooks.streaming.running import UpsertSink, deduplicate_stream

UNSCREENED_FLOWS = tuple(flow for flow in STANDARD_FLOWS if not flow.screens)

OPEN_ITEM_SCHEMA = {
    FLOW: "string",
    DATE: "date",
    "id": "string",
    **dict.fromkeys(
        ("amount", *SIDE_COUNTS, "open_primaries", "open_postings"), "bigint"
    ),
}
HOURLY_SCHEMA = {
    "hour_start": "timestamp_ntz",
    "direction": "string",
    **dict.fromkeys(("messages", "approved", "declined"), "bigint"),
    "approved_amount": MONEY_TYPE,
    "month": "date",
}
ALERT_SCHEMA = {
    "id": "string",
    "amount": "bigint",
    "txn_timestamp": "string",
    "message_type": "string",
    "copies": "bigint",
    "business_dates": "bigint",
    "first_date": "date",
    "last_date": "date",
    "month": "date",
}
LINK_SCHEMA = {
    "id": "string",
    "amount": "bigint",
    "original_time": "timestamp_ntz",
    "reversal_time": "timestamp_ntz",
    "minutes_apart": "bigint",
}


def get_open_item_table(spark: SparkSession, path: str) -> DatePartitionedTable:
    return DatePartitionedTable(spark, path, OPEN_ITEM_SCHEMA)


def get_hourly_table(spark: SparkSession, path: str) -> DatePartitionedTable:
    return DatePartitionedTable(spark, path, HOURLY_SCHEMA, by="month", totals=True)


def get_alert_table(spark: SparkSession, path: str) -> DatePartitionedTable:
    return DatePartitionedTable(spark, path, ALERT_SCHEMA, by="month")


def watch_open_items(
    streams: Tables,
    checkpoint: str,
    table: DatePartitionedTable,
    flows: Sequence[Flow] = UNSCREENED_FLOWS,
) -> DataStreamWriter:
    """Maintain a table of the match keys that have unmatched records. An item can close and reopen."""
    if any(flow.screens for flow in flows):
        raise ValueError(
            "a later test trace can withdraw a screened flow's records, which running counts cannot undo"
        )
    records = Reconciliation(streams, flows).records().dropna(subset=["id", "amount"])
    items = derive_outcome_counts(
        count_by_side(records, MATCH_KEY), F.lit(True)
    ).selectExpr(
        *MATCH_KEY,
        *SIDE_COUNTS,
        "primary_breaks AS open_primaries",
        "counterpart_breaks AS open_postings",
    )
    return UpsertSink(
        table, MATCH_KEY, checkpoint, keep="open_primaries + open_postings > 0"
    ).of(items)


def watch_hourly_traffic(
    streams: Tables,
    checkpoint: str,
    table: DatePartitionedTable,
    bank: Bank = DEFAULT_BANK,
) -> DataStreamWriter:
    """Maintain the volume, declines and approved amount of original messages by clock hour and direction."""
    direction = (
        F.when(F.expr(bank.incoming), "incoming")
        .when(F.expr(bank.outgoing), "outgoing")
        .otherwise("unknown")
    )
    originals = streams[EBRA.table].filter(F.col("message_type") == ORIGINAL_MESSAGE)
    messages = normalize(
        originals,
        EBRA,
        "event_time",
        direction.alias("direction"),
        "amount",
        "response_code",
    )
    is_approved = F.col("response_code") == APPROVED_RESPONSE
    totals = (
        messages.filter("event_time IS NOT NULL")
        .groupBy(hour_start(F.col("event_time")).alias("hour_start"), "direction")
        .agg(
            F.count("*").alias("messages"),
            F.count_if(is_approved).alias("approved"),
            F.count_if(~is_approved).alias("declined"),
            sum_amounts(where=is_approved).alias("approved_amount"),
        )
        .withColumn("month", F.trunc(F.col("hour_start").cast("date"), "month"))
    )
    return UpsertSink(table, ["hour_start", "direction"], checkpoint).of(totals)


def watch_replays(
    streams: Tables, checkpoint: str, table: DatePartitionedTable
) -> DataStreamWriter:
    """Maintain a table of duplicate clearing messages, partitioned by the month of their transaction timestamp."""
    message_key = ["id", "amount", "txn_timestamp", "message_type"]
    messages = normalize(
        streams[EBRA.table],
        EBRA,
        "id",
        "amount",
        F.col("txn_timestamp"),
        F.col("message_type"),
        DATE,
    )
    txn_date = F.coalesce(
        parse_compact_date(F.substring("txn_timestamp", 1, 8)),
        F.expr("date '1970-01-01'"),
    )
    alerts = (
        messages.dropna()
        .filter(is_non_empty("id"))
        .groupBy(*message_key)
        .agg(F.count("*").alias("copies"), F.collect_set(DATE).alias("dates"))
        .filter("copies > 1")
        .select(
            *message_key,
            "copies",
            F.size("dates").cast("bigint").alias("business_dates"),
            F.array_min("dates").alias("first_date"),
            F.array_max("dates").alias("last_date"),
            F.trunc(txn_date, "month").alias("month"),
        )
    )
    return UpsertSink(table, message_key, checkpoint).of(alerts)


def watch_reversals(
    streams: Tables, checkpoint: str, table: str, max_hours: int = 72
) -> DataStreamWriter:
    """Append a link from each reversal to every original with the same id and amount in the preceding ``max_hours``.

    The join key includes a time bucket of that length, and each reversal is exploded into its
    own bucket and the previous one. This spreads a frequently recurring key across many tasks
    and limits comparisons to records that are close in time.
    """

    def prepare_messages(ledger: Ledger, time_col: str) -> DataFrame:
        raw_df = streams[ledger.table].filter(approved_messages(ledger))
        approved_df = normalize(raw_df, ledger, "id", "amount", "event_time")
        time_bucket = integer_divide(
            epoch_seconds(F.col("event_time")), F.lit(max_hours * 3600)
        )
        deduplicated_df = deduplicate_stream(
            approved_df.dropna().filter(is_non_empty("id"))
        )
        return deduplicated_df.withColumn("period", time_bucket).withColumnRenamed(
            "event_time", time_col
        )

    originals = prepare_messages(EBRA, "original_time")
    reversals = prepare_messages(EBRV, "reversal_time").withColumn(
        "period", F.expr("explode(array(period - 1, period))")
    )
    links = (
        originals.join(reversals, ["id", "amount", "period"])
        .withColumn(
            "minutes_apart",
            minutes_between(F.col("original_time"), F.col("reversal_time")),
        )
        .filter(F.col("minutes_apart").between(0, max_hours * 60))
    )
    return (
        links.select(*LINK_SCHEMA)
        .writeStream.format("parquet")
        .options(path=table, checkpointLocation=checkpoint)
    )


def stream_open_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the staging tables through the open items job and return the resulting table."""
    table = get_open_item_table(spark, create_scratch_folder(spark, "open-items"))
    replay_staging(
        TableFolder(spark, data_dir), LEDGERS, partial(watch_open_items, table=table)
    )
    return table.read()


def stream_hourly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the log of originals through the hourly traffic job and return the totals."""
    table = get_hourly_table(spark, create_scratch_folder(spark, "hourly"))
    replay_staging(
        TableFolder(spark, data_dir), [EBRA], partial(watch_hourly_traffic, table=table)
    )
    return table.read().drop("month")


def stream_replay_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the log of originals through the duplicate message job and return the alerts."""
    table = get_alert_table(spark, create_scratch_folder(spark, "alerts"))
    replay_staging(
        TableFolder(spark, data_dir), [EBRA], partial(watch_replays, table=table)
    )
    return table.read().drop("month")


def stream_reversal_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay both clearing logs through the reversal job and return the links from reversals to originals."""
    table = create_scratch_folder(spark, "links")
    replay_staging(
        TableFolder(spark, data_dir),
        CLEARING_LOGS,
        partial(watch_reversals, table=table),
    )
    return spark.read.schema(to_ddl(LINK_SCHEMA)).parquet(table)
