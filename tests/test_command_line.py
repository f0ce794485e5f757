import json
import re
from pathlib import Path

import pytest

from evenbooks.catalog import all_queries
from evenbooks.cli import main
from evenbooks.sources.ledgers import SENDERS
from tests.support.compare import rows
from tests.support.records import (
    DAY,
    NEXT_DAY,
    format_feed_line,
    original,
    posting,
    reversal,
    make_staging_tables,
    write_feeds,
    write_file,
)


def test_run_writes_reports_and_query_reads_from_store(spark, tmp_path):
    write_feeds(
        tmp_path / "feeds",
        [DAY],
        original(1, destination_bank="0099"),
        posting(1),
        posting(2),
    )
    (tmp_path / "bank.json").write_text(json.dumps({"bank": {"code": "0099"}}))
    dir_args = [f"--{name}={tmp_path / name}" for name in ("feeds", "store", "reports")]
    assert (
        main(
            [
                "run",
                *dir_args,
                f"--start={DAY}",
                f"--end={DAY}",
                f"--settings={tmp_path}/bank.json",
            ]
        )
        == 0
    )
    assert sorted(path.name for path in (tmp_path / "reports").iterdir()) == [
        "DETAIL_2025-10.csv",
        "DETAIL_ALL.csv",
        f"DETAIL_INCOMING_EFT_{DAY}.csv",
        f"SUMMARY_INCOMING_EFT_{DAY}.csv",
    ]
    assert "SCTEF MATCHED EBRA,1," in (
        tmp_path / "reports" / f"SUMMARY_INCOMING_EFT_{DAY}.csv"
    ).read_text("utf-8")
    assert (
        main(
            [
                "query",
                "normalize_processor",
                f"--tables={tmp_path}/store",
                f"--output={tmp_path}/out",
            ]
        )
        == 0
    )
    assert sorted(row.id for row in rows(spark.read.parquet(f"{tmp_path}/out"))) == [
        "1",
        "2",
    ]


def test_provisional_reload_export_and_restore_end_to_end(spark, store, tmp_path):
    feeds_arg, store_arg, reports_arg = (
        f"--{name}={tmp_path / name}" for name in ("feeds", "store", "reports")
    )
    date_args = [f"--start={DAY}", f"--end={DAY}"]
    write_file(tmp_path / "feeds" / f"EBRA_C1_{DAY}.txt", format_feed_line(original(1)))
    assert main(["provisional", feeds_arg, store_arg, *date_args]) == 0
    assert [row.status for row in rows(store.detail.read())] == [
        "EBRA NOT MATCHED SCTEF"
    ]
    assert main(["verify", store_arg]) == 1

    write_feeds(tmp_path / "feeds", [DAY], original(1), posting(1))
    assert main(["reload", feeds_arg, store_arg]) == 0
    assert main(["verify", store_arg]) == 0
    final_rows = rows(store.detail.read())
    assert [row.status for row in final_rows] == ["SCTEF MATCHED EBRA"]

    assert (
        main(
            [
                "run",
                store_arg,
                reports_arg,
                *date_args,
                "--no-load",
                "--no-reconcile",
                "--single-files",
            ]
        )
        == 0
    )
    assert (tmp_path / "reports" / "DETAIL_ALL.csv").is_file()
    assert main(["consolidate", reports_arg]) == 0
    store.reset()
    assert main(["restore", store_arg, reports_arg]) == 0
    assert rows(store.detail.read()) == final_rows


def test_commands_use_stored_resequence_setting_unless_overridden(
    spark, store, tmp_path
):
    for sender in SENDERS:
        write_feeds(
            tmp_path / sender.lower(),
            [DAY],
            original(),
            original(),
            reversal(),
            posting(),
        )
    feeds_args = [
        "--feeds",
        *(f"{sender}={tmp_path / sender.lower()}" for sender in SENDERS),
    ]
    store_arg = f"--store={store.folder}"
    assert (
        main(
            [
                "run",
                *feeds_args,
                store_arg,
                f"--start={DAY}",
                f"--end={DAY}",
                "--no-export",
                "--resequence",
            ]
        )
        == 0
    )
    assert main(["verify", store_arg]) == 0
    assert main(["reload", *feeds_args, store_arg]) == 0
    assert [row.status for row in rows(store.detail.read())] == ["SCTEF MATCHED EBRA"]
    (tmp_path / "settings.json").write_text(json.dumps({"resequence": False}))
    assert (
        main(["reload", *feeds_args, store_arg, f"--settings={tmp_path}/settings.json"])
        == 0
    )
    assert store.detail.read().count() == 2


@pytest.mark.parametrize(
    "job", ["results", "open_items", "hourly_totals", "replay_alerts", "reversal_links"]
)
def test_streaming_job_writes_output_table(spark, tmp_path, job):
    for name, staging_df in make_staging_tables(
        spark, original(), original(), reversal()
    ).items():
        staging_df.write.parquet(f"{tmp_path}/inbox/{name}")
    assert (
        main(["stream", job, f"--inbox={tmp_path}/inbox", f"--store={tmp_path}/store"])
        == 0
    )
    table = "reconciliation_detail" if job == "results" else job
    assert spark.read.parquet(f"{tmp_path}/store/{table}").count() == 1


def test_missing_stage_directory_argument_is_usage_error(tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(["run", f"--store={tmp_path}", f"--start={DAY}", f"--end={DAY}"])
    assert "--no-load" in capsys.readouterr().err


def test_missing_feed_is_logged_and_fails_command(spark, tmp_path, caplog):
    dir_args = [f"--{name}={tmp_path / name}" for name in ("feeds", "store", "reports")]
    assert main(["close", *dir_args, f"--date={NEXT_DAY}"]) == 1
    assert f"SCTEF_{NEXT_DAY}.csv" in caplog.text


def test_every_query_has_description(capsys):
    assert main(["queries"]) == 0
    output_lines = capsys.readouterr().out.splitlines()
    assert any(line.startswith("recon_all_flows") for line in output_lines)
    assert all(line.endswith(".") for line in output_lines)


def test_documented_queries_match_catalog():
    guide = (Path(__file__).parent.parent / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert sorted(re.findall(r"^\| \[`(\w+)`\]", guide, re.MULTILINE)) == sorted(
        all_queries()
    )
