"""Tests for incremental jobs with late-arriving data, replayed batches and mid-write failures."""

import json
import os
from contextlib import contextmanager
from datetime import timedelta
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from evenbooks.breaks.open_items import OpenItemLedger
from evenbooks.plans.reconciliation import Reconciliation
from evenbooks.sources.filesystem import FileSystem
from evenbooks.sources.store import DatePartitionedTable
from evenbooks.streaming import monitors
from evenbooks.streaming.ingest import ingest_deliveries, summarize_staged_files
from evenbooks.streaming.results import keep_results_current
from evenbooks.streaming.running import run_available_now, read_staging_streams
from tests.support.compare import assert_same_rows, rows
from tests.support.effort import effort
from tests.support.records import (
    DAY,
    HEADER,
    NEXT_DAY,
    OUTGOING,
    TEST_PAYER,
    format_feed_line,
    original,
    posting,
    reversal,
    make_staging_tables,
    write_file,
)


class StreamHarness:
    """Run a streaming job over an input directory that the test populates."""

    def __init__(self, spark, base_dir, job, *job_args):
        self.spark = spark
        self.inbox = base_dir / "inbox"
        self.checkpoint = base_dir / "checkpoint"
        self.numbers = count()
        self.writer = job(
            read_staging_streams(spark, str(self.inbox)),
            str(self.checkpoint),
            *job_args,
        )

    def receive(self, *records):
        staging = make_staging_tables(self.spark, *records)
        for ledger in {ledger for ledger, _ in records}:
            staging[ledger.table].write.parquet(
                f"{self.inbox}/{ledger.table}/{next(self.numbers)}"
            )
        run_available_now(self.spark, self.writer)

    def repeat_last_batch(self):
        """Replay the last batch, simulating a crash between the sink write and the checkpoint commit."""
        last_commit = max(
            self.checkpoint.glob("commits/[0-9]*"), key=lambda path: int(path.name)
        )
        for path in (last_commit, *last_commit.parent.glob(f".{last_commit.name}.crc")):
            path.unlink()
        self.receive()


@contextmanager
def stop_halfway_through_a_replacement():
    """Fail the job during a partition overwrite, after deleting the old rows but before writing the new ones."""
    replace = DatePartitionedTable.replace

    def clear_partitions_and_fail(table, new_rows, dates=(), **_):
        replace(table, new_rows.limit(0), dates)
        raise OSError("the cluster went away")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="went away"
    ):
        patch.setattr(DatePartitionedTable, "replace", clear_partitions_and_fail)
        yield


def test_open_items_close_and_reopen_across_restarts(spark, tmp_path):
    table = monitors.get_open_item_table(spark, str(tmp_path / "table"))
    stream = StreamHarness(spark, tmp_path, monitors.watch_open_items, table)

    def get_open_items():
        return sorted(
            (row.id, row.open_primaries, row.open_postings)
            for row in rows(table.read())
        )

    stream.receive(original(1), original(2), posting(3, day=NEXT_DAY))
    assert get_open_items() == [("1", 1, 0), ("2", 1, 0), ("3", 0, 1)]
    with stop_halfway_through_a_replacement():
        stream.receive(posting(1), original(3, day=NEXT_DAY))
    stream.receive()
    assert get_open_items() == [("2", 1, 0)]
    stream.receive(reversal(1))
    stream.repeat_last_batch()
    assert get_open_items() == [("1", 0, 1), ("2", 1, 0)]


def test_reprocessed_batch_does_not_trigger_replay_alert(spark, tmp_path):
    table = monitors.get_alert_table(spark, str(tmp_path / "table"))
    stream = StreamHarness(spark, tmp_path, monitors.watch_replays, table)
    stream.receive(original(1), original(2))
    stream.repeat_last_batch()
    assert not rows(table.read())
    replay_date = DAY + timedelta(400)
    stream.receive(original(1, day=replay_date, txn_timestamp="202510011430"))
    assert_same_rows(
        table.read().drop("month"),
        [("1", 25000, "202510011430", "0210", 2, 2, DAY, replay_date)],
    )


def test_reads_file_with_old_modification_time(spark, tmp_path):
    table = monitors.get_hourly_table(spark, str(tmp_path / "table"))
    stream = StreamHarness(spark, tmp_path, monitors.watch_hourly_traffic, table)
    stream.receive(original(1))
    make_staging_tables(spark, original(2))["ebra_raw"].write.parquet(
        f"{stream.inbox}/ebra_raw/from-backup"
    )
    for path in stream.inbox.glob("ebra_raw/from-backup/*"):
        os.utime(path, (10**9, 10**9))
    stream.receive()
    assert [row.messages for row in rows(table.read())] == [2]


def test_late_message_is_counted_once_in_its_event_time_hour(spark, tmp_path):
    table = monitors.get_hourly_table(spark, str(tmp_path / "table"))
    stream = StreamHarness(spark, tmp_path, monitors.watch_hourly_traffic, table)
    stream.receive(original(1), original(2, day=DAY + timedelta(30)))
    stream.receive(original(3, response_code="051"))
    stream.repeat_last_batch()
    assert [
        (row.messages, row.approved, row.declined) for row in sorted(rows(table.read()))
    ] == [(2, 1, 1), (1, 1, 0)]


def test_links_out_of_order_reversals_without_duplicates(spark, tmp_path):
    stream = StreamHarness(
        spark, tmp_path, monitors.watch_reversals, str(tmp_path / "table")
    )
    timestamps = ["202510011429", "202510011430", "202510041430", "202510041431"]
    stream.receive(*(reversal(txn_timestamp=timestamp) for timestamp in timestamps))
    stream.receive(original(), original(), reversal())
    stream.repeat_last_batch()
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "table")).select("minutes_apart"),
        [(0,), (72 * 60,)],
    )


def test_results_update_on_late_postings_reversals_and_test_traces(
    spark, tmp_path, store
):
    stream = StreamHarness(spark, tmp_path, keep_results_current, store)
    old_date = DAY - timedelta(90)
    initial_records = [
        original(1),
        original(2),
        posting(2),
        original(3, day=old_date, **OUTGOING),
        original(4, "12.5"),
    ]
    late_records = [
        posting(1),
        reversal(2),
        original(3, day=NEXT_DAY, response_code="051", **TEST_PAYER),
    ]
    stream.receive(*initial_records)
    assert old_date in {row.reconciliation_date for row in rows(store.detail.read())}
    with stop_halfway_through_a_replacement():
        stream.receive(*late_records)
    stream.receive()
    batch_reconciliation = Reconciliation(
        make_staging_tables(spark, *initial_records, *late_records)
    )
    assert_same_rows(store.detail.read(), batch_reconciliation.detail())
    assert_same_rows(store.summary.read(), batch_reconciliation.summary())
    expected_statuses = {
        "1": "SCTEF MATCHED EBRA",
        "2": "SCTEF NOT MATCHED EBRA",
        "4": "EBRA NOT MATCHED SCTEF",
    }
    assert {
        row.id: row.status for row in rows(store.detail.read())
    } == expected_statuses


def test_late_row_or_test_trace_does_not_read_unaffected_partitions(
    spark, tmp_path, store
):
    stream = StreamHarness(spark, tmp_path, keep_results_current, store)
    unaffected_date = DAY - timedelta(30)
    old_date = DAY - timedelta(90)
    declined_test = {"response_code": "051", **TEST_PAYER}
    history = [
        original(n, day=day, **OUTGOING)
        for n, day in ((1, unaffected_date), (2, old_date), (3, DAY))
    ]
    history += [
        original(4, day=old_date),
        original(9, day=unaffected_date, **declined_test),
    ]
    stream.receive(*history)
    unaffected_files = set(
        tmp_path.glob(f"store/reconciliation_*/*={old_date}/*=INCOMING EFT/*")
    )
    for path in (
        corrupted_files := list(
            tmp_path.glob(f"store/arrivals/rows/*={unaffected_date}/*/*.parquet")
        )
    ):
        path.write_bytes(b"corrupted on purpose, so that reading it would fail")
    late_records = [
        posting(3, proc_code="111123"),
        original(2, day=NEXT_DAY, **declined_test),
    ]
    stream.receive(*late_records)
    assert (
        corrupted_files
        and unaffected_files
        and all(path.exists() for path in unaffected_files)
    )
    assert_same_rows(
        store.summary.read(),
        Reconciliation(make_staging_tables(spark, *history, *late_records)).summary(),
    )


def test_corrected_cycle_overwrites_only_that_cycle_regardless_of_arrival_order(
    spark, tmp_path, store
):
    job = ingest_deliveries(str(tmp_path), str(tmp_path / "checkpoint"), store)
    cycle1_file = f"EBRA_C1_{DAY}.txt"
    cycle2_file = f"EBRA_C2_{DAY}.txt"
    extract_file = f"SCTEF_{DAY}.csv"

    def write_delivery(delivery_id, file_name, *lines):
        write_file(tmp_path / "files" / str(delivery_id), *lines)
        receipt = {
            "delivery_id": delivery_id,
            "file_name": file_name,
            "received_at": f"2025-10-02T00:00:0{delivery_id}",
        }
        write_file(tmp_path / "receipts" / f"{delivery_id}.json", json.dumps(receipt))

    write_delivery(2, cycle1_file, format_feed_line(original(1, 20)))
    write_delivery(3, cycle2_file, format_feed_line(original(2, 30)))
    write_delivery(4, extract_file, HEADER, format_feed_line(posting(1, 40)))
    run_available_now(spark, job)
    write_delivery(1, cycle2_file, format_feed_line(original(2, 10)))
    write_delivery(5, cycle1_file)
    # Intentionally malformed: the last line has an unclosed quote.
    write_delivery(
        6, extract_file, HEADER, format_feed_line(posting(1, 60)), '1;"unclosed'
    )
    write_delivery(7, "notes.txt", "a stray")
    with stop_halfway_through_a_replacement():
        run_available_now(spark, job)
    run_available_now(spark, job)
    assert_same_rows(
        summarize_staged_files(store),
        [
            (cycle1_file, 5, 0, 0, 0),
            (cycle2_file, 3, 1, 30, 0),
            (extract_file, 4, 1, 40, 1),
        ],
    )


def test_open_item_ledger_merges_each_batch_exactly_once(spark, tmp_path, monkeypatch):
    ledger = OpenItemLedger(spark, str(tmp_path))

    def merge_batch(batch_id, *records):
        return ledger.merge(
            batch_id, Reconciliation(make_staging_tables(spark, *records)).keys()
        )

    def get_item_states():
        return [(row.item_state, row.open_amount) for row in rows(ledger.read())]

    def raise_os_error(*_):
        raise OSError("the cluster went away")

    assert merge_batch("first", original())
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(FileSystem, "publish", raise_os_error)
        merge_batch("second", posting(day=NEXT_DAY))
    assert get_item_states() == [("awaiting_counterpart", 25000)]
    assert merge_batch("second", posting(day=NEXT_DAY))
    assert not merge_batch("first", original())
    assert get_item_states() == [("cleared", 0)]
    assert merge_batch("third", posting(day=NEXT_DAY + timedelta(1)))
    assert get_item_states() == [("awaiting_primary", -25000)]
    assert OpenItemLedger(spark, str(tmp_path)).batches() == [
        "first",
        "second",
        "third",
    ]


def test_merge_write_volume_is_proportional_to_batch_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("evenbooks.breaks.open_items.FIRST_TOTAL", 2)
    ledger = OpenItemLedger(spark, str(tmp_path))
    rows_written = []
    for batch_id, batch_size in enumerate([50, 1, 1, 1, 1]):
        with effort(spark) as metrics:
            ledger.merge(
                str(batch_id),
                Reconciliation(
                    make_staging_tables(spark, *map(original, range(1, batch_size + 1)))
                ).keys(),
            )
        rows_written.append(metrics.written)
    assert rows_written == [50, 1 + 50, 1, 1 + 50, 1]
    assert sorted(row.primary_breaks for row in rows(ledger.read())) == [1] * 49 + [5]
