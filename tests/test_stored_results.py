"""Tests for reruns, failure recovery and resets of the stored tables. The invalid inputs are synthetic."""

from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest

from evenbooks.errors import MalformedAmountError
from evenbooks.jobs.backfill import run_backfill
from evenbooks.jobs.integrity import find_results_to_rerun
from evenbooks.jobs.provisional import reconcile_provisionally
from evenbooks.jobs.reconcile import (
    reconcile_dates,
    reload_and_rerun,
    rerun_reloaded_dates,
    store_results,
    store_summary,
)
from evenbooks.plans.flows import DEFAULT_BANK
from evenbooks.plans.reconciliation import Reconciliation
from evenbooks.sources.feeds import FeedFolder
from evenbooks.sources.ledgers import EBRA, LEDGERS
from evenbooks.sources.store import Store
from tests.support.compare import assert_same_rows, rows
from tests.support.records import (
    DAY,
    HEADER,
    NEXT_DAY,
    OUTGOING,
    TEST_PAYER,
    bank_record,
    format_feed_line,
    original,
    posting,
    get_ledger_rows,
    make_staging_tables,
    write_feeds,
    write_file,
)
from tests.support.tangled import write_tables


def get_stored_ids(store):
    return sorted(row.id for row in rows(store.detail.read()))


def read_partition_files(base_dir, day):
    return {
        path: path.read_bytes()
        for path in Path(base_dir).glob(f"*/*={day}/**/*")
        if path.is_file()
    }


def test_rerun_overwrites_only_its_own_flows_and_dates(spark, store):
    initial_staging = make_staging_tables(
        spark, original(1), original(2, day=NEXT_DAY), bank_record(3)
    )
    assert store_results(Reconciliation(initial_staging), store) == (3, 8)
    corrected_staging = make_staging_tables(spark, original(4), posting(4))
    for _ in range(2):
        assert store_results(
            Reconciliation(corrected_staging, [DEFAULT_BANK.incoming_eft()]), store
        ) == (1, 4)
        assert get_stored_ids(store) == ["2", "3", "4"]
    final_staging = make_staging_tables(
        spark, original(4), posting(4), original(2, day=NEXT_DAY), bank_record(3)
    )
    assert_same_rows(store.summary.read(), Reconciliation(final_staging).summary())


def test_single_flow_rerun_preserves_files_of_other_flows(spark, store):
    renamed_flow = replace(DEFAULT_BANK.incoming_eft(), name="IN/OUT: 100%")
    store_results(Reconciliation(make_staging_tables(spark, bank_record(3))), store)
    files_before = read_partition_files(store.folder, DAY)
    for records, expected_ids in (
        ([original(1)], ["1", "3"]),
        ([original(2)], ["2", "3"]),
        ([], ["3"]),
    ):
        store_results(
            Reconciliation(make_staging_tables(spark, *records), [renamed_flow], [DAY]),
            store,
        )
        assert get_stored_ids(store) == expected_ids
        assert (
            files_before
            and files_before.items() < read_partition_files(store.folder, DAY).items()
        )


@pytest.mark.parametrize(
    "corrected",
    [original(2), original(1, origin_account="77"), original(1, origin_rut=None)],
)
def test_results_are_stale_when_only_a_detail_field_changes(spark, store, corrected):
    store.import_staging(make_staging_tables(spark, original(1)))
    reconcile_dates(store, [DAY])
    store.import_staging(make_staging_tables(spark, corrected))
    assert rows(find_results_to_rerun(store)) == [("INCOMING EFT", DAY, False, True)]


def test_store_rejects_results_with_mismatched_resequence_setting(spark, store):
    with pytest.raises(ValueError, match="resequence=False"):
        store_results(
            Reconciliation(make_staging_tables(spark, original()), resequence=True),
            store,
        )


def test_rerun_with_no_in_scope_rows_clears_date_partition(spark, store):
    store_results(
        Reconciliation(
            make_staging_tables(spark, original(1), original(2, day=NEXT_DAY))
        ),
        store,
    )
    assert store_results(
        Reconciliation(make_staging_tables(spark, original(1, response_code="051"))),
        store,
    ) == (0, 0)
    assert get_stored_ids(store) == ["2"]
    assert {row.reconciliation_date for row in rows(store.summary.read())} == {NEXT_DAY}


@pytest.mark.parametrize("write", [store_results, store_summary])
def test_malformed_amount_fails_before_write_only_when_in_scope(spark, store, write):
    non_blocking_records = (
        original(1, "ABC", response_code="051"),
        posting(2, "1,5", proc_code="999999"),
        original(3),
    )
    with pytest.raises(MalformedAmountError, match=f"INCOMING PAYMENTS on {NEXT_DAY}"):
        write(
            Reconciliation(
                make_staging_tables(
                    spark, *non_blocking_records, bank_record(4, "12.5", NEXT_DAY)
                )
            ),
            store,
        )
    assert not store.detail.dates() and not store.summary.dates()
    write(
        Reconciliation(
            make_staging_tables(
                spark, *non_blocking_records, bank_record(4, "12.5", NEXT_DAY)
            ),
            dates=[DAY],
        ),
        store,
    )
    assert store.summary.dates() == {DAY}


def test_reset_rejects_directory_that_is_not_a_table(store):
    unrelated_file = Path(store.detail.path) / "notes.txt"
    write_file(unrelated_file, "not ours")
    with pytest.raises(ValueError, match="not a table"):
        store.reset()
    assert unrelated_file.exists()


def test_backfill_resumes_after_failure_between_detail_and_summary_writes(
    spark, store, tmp_path, monkeypatch
):
    def backfill(target_store, *records, **options):
        write_feeds(tmp_path / "feeds", [DAY, NEXT_DAY], *records)
        run_backfill(
            target_store,
            FeedFolder(spark, str(tmp_path / "feeds")),
            None,
            DAY,
            NEXT_DAY,
            export=False,
            **options,
        )

    def raise_os_error(*_, **__):
        raise OSError("the cluster went away")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(store.summary, "replace", raise_os_error)
        backfill(store, original(1), bank_record(2, day=NEXT_DAY), reset=True)
    assert get_stored_ids(store) == ["1", "2"]
    expected_reruns = [
        ("INCOMING EFT", DAY, True, True),
        ("INCOMING PAYMENTS", NEXT_DAY, True, True),
    ]
    assert_same_rows(find_results_to_rerun(store), expected_reruns)
    clean_store = Store(spark, str(tmp_path / "clean"))
    for target in (store, clean_store):
        backfill(target, original(3), posting(3))
    for name, table in clean_store.tables.items():
        assert_same_rows(store.tables[name].read(), table.read())
    assert not rows(find_results_to_rerun(store))


def test_uses_indexed_test_traces_for_other_dates_until_reloaded(spark, store):
    transfers = [original(n, day=NEXT_DAY, **OUTGOING) for n in (1, 2)]
    store.import_staging(
        make_staging_tables(spark, original(1, **TEST_PAYER), *transfers)
    )
    reconcile_dates(store, [NEXT_DAY])
    assert get_stored_ids(store) == ["2"]
    for path in read_partition_files(store.folder, DAY):
        path.write_bytes(b"corrupted on purpose, so that reading it would fail")
    reconcile_dates(store, [NEXT_DAY])
    assert get_stored_ids(store) == ["2"]
    store.import_staging(make_staging_tables(spark, original(2, **TEST_PAYER)))
    reconcile_dates(store, [NEXT_DAY])
    assert get_stored_ids(store) == ["1"]


def test_rerun_skips_dates_already_scanned_for_test_traces(
    spark, tmp_path, monkeypatch
):
    test_transfers = [
        original(n, day=day, response_code="051", **TEST_PAYER)
        for n, day in ((1, DAY), (1, DAY), (2, NEXT_DAY))
    ]
    history = [*test_transfers, *(original(n, **OUTGOING) for n in (2, 3, None))]
    corrected_records = [original(n, day=NEXT_DAY, **OUTGOING) for n in (1, 2, 2, None)]
    file_names = [name for ledger in LEDGERS for name in ledger.file_names(NEXT_DAY)]
    tables = {
        EBRA.table: get_ledger_rows(EBRA, history),
        "feed_files": [
            (delivery_id, name, datetime(2025, 10, 3), HEADER)
            for delivery_id, name in enumerate(file_names)
        ],
        "feed_lines": [
            (line_number, 0, format_feed_line(record))
            for line_number, record in enumerate(corrected_records)
        ],
    }

    def corrupt_history_and_rerun(store, feeds):
        (partition_dir,) = Path(
            store.staging[EBRA.table].path.removeprefix("file:")
        ).glob(f"*={DAY}")
        for part_file in partition_dir.glob("*.parquet"):
            part_file.write_bytes(
                b"corrupted on purpose, so that reading it would fail"
            )
        reload_and_rerun(store, feeds)

    monkeypatch.setattr(
        "evenbooks.jobs.reconcile.reload_and_rerun", corrupt_history_and_rerun
    )
    summary = rows(
        rerun_reloaded_dates(spark, write_tables(tmp_path / "tables", tables))
    )
    assert {
        row.reconciliation_date: row.total for row in summary if row.status == "EBRA"
    } == {DAY: 1, NEXT_DAY: 2}


def test_provisional_run_quarantines_invalid_records(spark, store, tmp_path):
    bad_amount_line = format_feed_line(original(2, "12.5"))
    declined_line = format_feed_line(original(3, "ABC", response_code="051"))
    write_file(
        tmp_path / f"EBRA_C1_{DAY}.txt",
        format_feed_line(original(1)),
        bad_amount_line,
        declined_line,
    )
    write_file(
        tmp_path / f"SCTEF_{DAY}.csv", HEADER, format_feed_line(posting(1)), '4;"5'
    )
    write_file(tmp_path / f"SCTEF_{NEXT_DAY}.csv", "", "6;7")
    reconcile_provisionally(store, FeedFolder(spark, str(tmp_path)), [DAY, NEXT_DAY])
    assert_same_rows(
        store.quarantine.read(),
        [
            (f"EBRA_C1_{DAY}.txt", "malformed_amount", bad_amount_line, DAY),
            (f"SCTEF_{DAY}.csv", "bad_record", '4;"5', DAY),
            (f"SCTEF_{NEXT_DAY}.csv", "bad_header", "6;7", NEXT_DAY),
        ],
    )
    assert get_stored_ids(store) == ["1"]
    assert ("INCOMING EFT", DAY, "QUARANTINED", 1, None) in rows(store.summary.read())
