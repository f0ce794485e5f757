"""Tests for loading feed files into staging tables. Malformed files are corrupted on purpose."""

from datetime import date

import pytest

from evenbooks.errors import AmbiguousFeedError, MissingFeedError, UnloadableFeedError
from evenbooks.jobs.loading import load_and_audit_files, load_complete_dates, load_dates
from evenbooks.quality.line_checks import quarantine_lines
from evenbooks.sources.archive import DeliveryArchive
from evenbooks.sources.feeds import FeedFolder, parse_feed_name
from evenbooks.sources.ledgers import EBRA, RDAP_1178, SCTEF
from evenbooks.sources.text_files import LINES_PER_TASK_SETTING
from tests.support.compare import assert_same_rows, rows
from tests.support.records import (
    BOM,
    DAY,
    HEADER,
    NEXT_DAY,
    format_feed_line,
    original,
    posting,
    get_ledger_rows,
    write_feeds,
    write_file,
)


@pytest.fixture
def landing(tmp_path):
    return tmp_path / "feeds"


@pytest.fixture
def feeds(spark, landing):
    return lambda: FeedFolder(spark, str(landing))


def test_parse_feed_name_requires_exact_match():
    assert parse_feed_name("RDAP1178_2024-02-29.txt") == (RDAP_1178, date(2024, 2, 29))
    invalid_names = [
        "EBRA_C3_2025-10-01.txt",
        "EBRA_C1_2025-02-30.txt",
        "SCTEF_2025-10-01.txt",
        "SCTEF_2025-10-01.csv.bak",
    ]
    assert not any(map(parse_feed_name, invalid_names))


def test_fixed_width_parsing_handles_edge_cases(landing, feeds):
    unicode_record = original(1, origin_name="ÑANDÚ 😀")
    na_name_record = original(2, origin_name="NA")
    first_cycle = [
        format_feed_line(unicode_record) + "\r",
        "",
        " \t\r",
        format_feed_line(na_name_record) + "tail",
    ]
    write_file(landing / "EBRA" / f"EBRA_C1_{DAY}.txt", *first_cycle)
    write_file(
        landing / "EBRA" / f"EBRA_C2_{DAY}.txt",
        format_feed_line(unicode_record),
        " 0003\t      77\r8",
    )
    truncated_row = ("0003", "77\r8", *[None] * 12, DAY)
    expected = [
        *get_ledger_rows(
            EBRA, [unicode_record, unicode_record, original(2, origin_name=None)]
        ),
        truncated_row,
    ]
    assert_same_rows(feeds().read(EBRA, [DAY]).select(*EBRA.schema), expected)


def test_processor_columns_are_mapped_by_header_per_file(landing, feeds):
    lines = ['1; 5 ;"NULL";"a;""b""";;x\r', "2;6", HEADER, "\f"]
    write_file(landing / f"SCTEF_{DAY}.csv", f"{BOM}{HEADER}\r", *lines)
    write_file(landing / f"SCTEF_{NEXT_DAY}.csv", "Proc_Code;TXN AMT;rrn", "222123;7;3")
    assert_same_rows(
        feeds().read(SCTEF, [DAY, NEXT_DAY]).select(*SCTEF.schema),
        [
            ("1", " 5 ", None, 'a;"b"', None, "x", DAY),
            ("2", "6", None, None, None, None, DAY),
            (*HEADER.split(";"), DAY),
            ("\f", None, None, None, None, None, DAY),
            ("3", "7", "222123", None, None, None, NEXT_DAY),
        ],
    )


def test_large_file_is_split_across_partitions_and_only_header_is_dropped(
    landing, feeds, configure
):
    write_file(
        landing / f"SCTEF_{DAY}.csv",
        HEADER,
        *(format_feed_line(posting(n)) for n in range(500)),
    )
    configure("spark.sql.files.maxPartitionBytes", 4096)
    loaded_rows = rows(
        feeds()
        .read(SCTEF, [DAY])
        .selectExpr("int(rrn) AS n", "spark_partition_id() AS task")
    )
    assert sorted(row.n for row in loaded_rows) == list(range(500))
    assert len({row.task for row in loaded_rows}) > 5


@pytest.mark.parametrize(
    ("content", "fault"),
    [
        ([], "bad_header"),
        (["", "1;2"], "bad_header"),
        ([f"{HEADER};CHANNEL"], "bad_header"),
        (["RRN;rrn", "1;2"], "bad_header"),
        (["RRN;txn amt", "1;2"], "bad_header"),
        (["RRN;TXN AMT", "1;2;"], "bad_record"),
        (["RRN;TXN AMT", '1;"2'], "bad_record"),
    ],
)
def test_malformed_file_is_reported_and_no_table_is_modified(
    landing, feeds, store, content, fault
):
    write_feeds(landing, [DAY, NEXT_DAY], original(), posting())
    write_file(landing / f"SCTEF_{NEXT_DAY}.csv", *content)
    with pytest.raises(UnloadableFeedError) as exc_info:
        load_dates(store, feeds(), [DAY, NEXT_DAY])
    assert exc_info.value.faults == {f"SCTEF_{NEXT_DAY}.csv": fault}
    assert not any(table.dates() for table in store.tables.values())


def test_missing_file_fails_strict_load_and_is_logged_by_lenient_load(
    landing, feeds, store, caplog
):
    write_feeds(landing, [DAY], original())
    write_file(landing / f"EBRA_C1_{NEXT_DAY}.txt", format_feed_line(original()))
    with pytest.raises(MissingFeedError, match=f"EBRA_C2_{NEXT_DAY}.txt"):
        load_dates(store, feeds(), [DAY, NEXT_DAY])
    assert not store.staging["ebra_raw"].dates()
    assert load_complete_dates(store, feeds()) == [DAY]
    assert store.staging["ebra_raw"].dates() == {DAY}
    assert f"{NEXT_DAY} is incomplete" in caplog.text


def test_reload_overwrites_only_its_date_partition_even_when_empty(
    landing, feeds, store
):
    write_feeds(
        landing,
        [DAY, NEXT_DAY],
        original(1),
        posting(1),
        original(2, day=NEXT_DAY),
        posting(2, day=NEXT_DAY),
    )
    load_dates(store, feeds(), [DAY, NEXT_DAY])
    write_feeds(landing, [DAY], original(3))
    for _ in range(2):
        assert load_dates(store, feeds(), [DAY])["ebra_raw"] == 1
        assert_same_rows(
            store.staging["ebra_raw"].read().selectExpr("int(trace_id)"), [(2,), (3,)]
        )
        assert_same_rows(
            store.staging["sctef_raw"].read().selectExpr("int(rrn)"), [(2,)]
        )


@pytest.mark.parametrize("lines_per_task", [7, 1_000_000])
def test_archived_deliveries_are_restored_byte_for_byte(
    spark, data_dirs, landing, configure, lines_per_task
):
    configure(LINES_PER_TASK_SETTING, lines_per_task)
    archive = DeliveryArchive.from_folder(spark, data_dirs["tangled"])
    archive.restore("is_first", str(landing))
    lines = sorted(rows(archive.lines))
    for delivery in rows(archive.deliveries().filter("is_first")):
        expected_lines = [delivery.header_line] if delivery.feed == "SCTEF" else []
        expected_lines += [
            line.line_text for line in lines if line.delivery_id == delivery.delivery_id
        ]
        assert (landing / delivery.file_name).read_bytes() == "".join(
            f"{line}\n" for line in expected_lines
        ).encode()


def test_per_sender_folders_are_audited_and_misfiled_files_are_not_loaded(
    spark, store, tmp_path
):
    folders = {
        "EBRA": tmp_path / "a" / "clearing",
        "SCTEF": tmp_path / "b",
        "RDAP": tmp_path / "c",
    }
    write_feeds(
        folders["EBRA"],
        [DAY, NEXT_DAY],
        original(1, 10),
        original(1, 10),
        posting(1, 99),
    )
    write_feeds(folders["RDAP"], [DAY, NEXT_DAY])
    write_file(
        folders["SCTEF"] / f"SCTEF_{DAY}.csv", HEADER, format_feed_line(posting(1, 30))
    )
    write_file(folders["SCTEF"] / "notes.txt")
    feeds = FeedFolder(
        spark, {sender: str(folder) for sender, folder in folders.items()}
    )
    audit_by_file = {
        row[:2]: row[2:] for row in rows(load_and_audit_files(store, feeds))
    }
    assert len(audit_by_file) == 30
    assert audit_by_file["EBRA", f"EBRA_C1_{DAY}.txt"] == ("loaded", 2, 20)
    assert audit_by_file["EBRA", f"EBRA_C2_{DAY}.txt"] == ("loaded", 0, 0)
    assert audit_by_file["SCTEF", f"SCTEF_{DAY}.csv"] == ("loaded", 1, 30)
    assert audit_by_file["EBRA", f"SCTEF_{DAY}.csv"] == ("misfiled", None, None)
    assert audit_by_file["EBRA", f"EBRA_C1_{NEXT_DAY}.txt"] == (
        "incomplete_date",
        None,
        None,
    )
    assert audit_by_file["SCTEF", "notes.txt"] == ("stray", None, None)


def test_duplicate_file_name_across_folders_raises(landing, feeds):
    for folder in (landing, landing / "SCTEF"):
        write_file(folder / f"SCTEF_{DAY}.csv", HEADER)
    with pytest.raises(AmbiguousFeedError, match=f"SCTEF/SCTEF_{DAY}.csv"):
        feeds()


def test_quarantine_lines_is_idempotent(spark, data_dirs, tmp_path):
    archive = DeliveryArchive.from_folder(spark, data_dirs["tangled"])
    first_run_rows = rows(quarantine_lines(archive, str(tmp_path)))
    assert first_run_rows
    assert_same_rows(quarantine_lines(archive, str(tmp_path)), first_run_rows)
