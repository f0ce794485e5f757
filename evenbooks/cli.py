"""The command line: ``python -m evenbooks <command>``."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter

from evenbooks.catalog import all_queries
from evenbooks.errors import ReconciliationError
from evenbooks.functions.times import date_range
from evenbooks.jobs.backfill import close_date, run_backfill
from evenbooks.jobs.integrity import find_results_to_rerun
from evenbooks.jobs.provisional import reconcile_provisionally
from evenbooks.jobs.reconcile import reload_and_rerun
from evenbooks.jobs.reporting import consolidate_reports, restore_detail
from evenbooks.plans.flows import DEFAULT_BANK, STANDARD_FLOWS, parse_settings
from evenbooks.schema import DATE
from evenbooks.session import build_session
from evenbooks.sources.feeds import FeedFolder
from evenbooks.sources.ledgers import SENDERS
from evenbooks.sources.reports import ReportFolder
from evenbooks.sources.store import Store
from evenbooks.streaming import monitors
from evenbooks.streaming.ingest import ingest_deliveries
from evenbooks.streaming.results import keep_results_current
from evenbooks.streaming.running import run_available_now, read_staging_streams, start

log = logging.getLogger(__name__)

STREAMING_JOBS = (
    "ingest",
    "results",
    "open_items",
    "hourly_totals",
    "replay_alerts",
    "reversal_links",
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Faulty input is reported in a line and gives exit status 1."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    for stage, folder in (("load", "feeds"), ("export", "reports")):
        if getattr(args, stage, False) and not getattr(args, folder):
            parser.error(f"give --{folder} or --no-{stage}")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("evenbooks").setLevel(logging.INFO)
    try:
        args.command(args)
    except ReconciliationError as fault:
        log.error("%s", fault)
        return 1
    return 0


def _run(args: argparse.Namespace) -> None:
    """Take a range of dates from feed files to daily, monthly and overall reports."""
    stages = {
        stage: getattr(args, stage)
        for stage in ("reset", "load", "reconcile", "export")
    }
    feeds = _open_feed_folder(args) if args.feeds else None
    reports = _open_report_folder(args) if args.reports else None
    run_backfill(
        _store(args), feeds, reports, args.start, args.end, flows=args.flows, **stages
    )


def _close(args: argparse.Namespace) -> None:
    """Load, reconcile and export one business date."""
    close_date(
        _store(args),
        _open_feed_folder(args),
        _open_report_folder(args),
        args.date,
        args.flows,
    )


def _reload(args: argparse.Namespace) -> None:
    """Load every complete date in a folder of late or corrected files, and reconcile those dates again."""
    reload_and_rerun(_store(args), _open_feed_folder(args), args.flows)


def _provisional(args: argparse.Namespace) -> None:
    """Reconcile whatever has arrived, putting faulty lines in quarantine."""
    reconcile_provisionally(
        _store(args),
        _open_feed_folder(args),
        date_range(args.start, args.end),
        args.flows,
    )


def _verify(args: argparse.Namespace) -> None:
    """Fail if any stored results are half written or outdated, naming the dates to run again."""
    if (
        doubtful := find_results_to_rerun(_store(args), flows=args.flows)
        .select(DATE)
        .distinct()
        .collect()
    ):
        raise ReconciliationError(
            "results need a rerun on "
            + ", ".join(str(day) for (day,) in sorted(doubtful))
        )


def _consolidate(args: argparse.Namespace) -> None:
    """Rewrite the monthly and overall reports from the daily ones."""
    consolidate_reports(_open_report_folder(args))


def _restore(args: argparse.Namespace) -> None:
    """Rebuild the detail table from the daily reports."""
    restore_detail(_open_report_folder(args), _store(args))


def _query(args: argparse.Namespace) -> None:
    """Run a query on a store or a folder of tables, and show its first rows or write them all."""
    result = all_queries()[args.name](build_session(), args.tables)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def _queries(args: argparse.Namespace) -> None:
    """List the queries."""
    for name, query in all_queries().items():
        print(f"{name:30} {inspect.getdoc(query).splitlines()[0]}")


def _stream(args: argparse.Namespace) -> None:
    """Run a streaming job: once over what has arrived, or for good."""
    spark = build_session()
    job = _build_streaming_job(spark, args)
    if args.every:
        start(spark, job, processingTime=f"{args.every} seconds").awaitTermination()
    else:
        run_available_now(spark, job)


def _build_streaming_job(
    spark: SparkSession, args: argparse.Namespace
) -> DataStreamWriter:
    checkpoint = f"{args.store}/checkpoints/{args.job}"
    table = f"{args.store}/{args.job}"
    if args.job == "ingest":
        return ingest_deliveries(args.inbox, checkpoint, _store(args))
    streams = read_staging_streams(spark, args.inbox)
    if args.job == "results":
        return keep_results_current(streams, checkpoint, _store(args), args.flows)
    if args.job == "open_items":
        unscreened = [flow for flow in args.flows if not flow.screens]
        return monitors.watch_open_items(
            streams, checkpoint, monitors.get_open_item_table(spark, table), unscreened
        )
    if args.job == "hourly_totals":
        return monitors.watch_hourly_traffic(
            streams, checkpoint, monitors.get_hourly_table(spark, table), args.bank
        )
    if args.job == "replay_alerts":
        return monitors.watch_replays(
            streams, checkpoint, monitors.get_alert_table(spark, table)
        )
    return monitors.watch_reversals(streams, checkpoint, table)


def _store(args: argparse.Namespace) -> Store:
    store = Store(build_session(), args.store)
    if args.resequence not in (None, store.resequence):
        if args.command is _verify:
            raise ReconciliationError(
                f"the store's results follow resequence={store.resequence}, unlike the settings"
            )
        log.info(
            "from now on, results in this store follow resequence=%s", args.resequence
        )
        store.resequence = args.resequence
    return store


def _open_feed_folder(args: argparse.Namespace) -> FeedFolder:
    return FeedFolder(build_session(), args.feeds)


def _open_report_folder(args: argparse.Namespace) -> ReportFolder:
    return ReportFolder(
        build_session(), args.reports, args.separator, args.single_files
    )


class _ReadSettings(argparse.Action):
    def __call__(
        self,
        parser: argparse.ArgumentParser,
        args: argparse.Namespace,
        path: str,
        option: str = "",
    ) -> None:
        settings = json.loads(Path(path).read_text(encoding="utf-8"))
        args.bank, args.flows = parse_settings(settings)
        if args.resequence is None:
            args.resequence = settings.get("resequence")


class _ReadFeedFolders(argparse.Action):
    def __call__(
        self,
        parser: argparse.ArgumentParser,
        args: argparse.Namespace,
        given: list[str],
        option: str = "",
    ) -> None:
        by_sender = dict(folder.partition("=")[::2] for folder in given)
        if len(given) > 1 and by_sender.keys() != set(SENDERS):
            parser.error(
                f"give one feed folder, or {' '.join(f'{sender}=FOLDER' for sender in SENDERS)}"
            )
        args.feeds = by_sender if len(given) > 1 else given[0]


_DATE_OPTION = {"type": date.fromisoformat, "required": True, "metavar": "YYYY-MM-DD"}
_OPTIONS = {
    "store": {"required": True, "help": "folder of the staging and result tables"},
    "feeds": {
        "required": True,
        "nargs": "+",
        "action": _ReadFeedFolders,
        "help": "folder of the daily feed files, or one for each sender: EBRA=… SCTEF=… RDAP=…",
    },
    "reports": {"required": True, "help": "folder of the CSV reports"},
    "separator": {"default": ",", "help": "between the fields of a report"},
    "single-files": {
        "action": "store_true",
        "help": "write each consolidated report as one file",
    },
    "settings": {
        "action": _ReadSettings,
        "help": "JSON file with the bank's codes, further flows and the rule",
    },
    "start": {**_DATE_OPTION, "help": "first business date"},
    "end": {**_DATE_OPTION, "help": "last business date"},
    "date": {**_DATE_OPTION, "help": "business date"},
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="evenbooks", description="Bank transaction reconciliation on Spark."
    )
    commands = parser.add_subparsers(required=True)

    def command(
        function: Callable[[argparse.Namespace], None], *options: str
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            function.__name__.lstrip("_"),
            help=function.__doc__,
            description=function.__doc__,
        )
        added.set_defaults(
            command=function,
            bank=DEFAULT_BANK,
            flows=STANDARD_FLOWS,
            single_files=False,
            resequence=None,
        )
        for option in options:
            added.add_argument(f"--{option}", **_OPTIONS[option])
        return added

    run = command(
        _run, "store", "start", "end", "separator", "single-files", "settings"
    )
    for folder in ("feeds", "reports"):
        run.add_argument(f"--{folder}", **_OPTIONS[folder] | {"required": False})
    for stage in ("load", "reconcile", "export"):
        run.add_argument(
            f"--no-{stage}",
            dest=stage,
            action="store_false",
            help=f"skip the {stage} stage",
        )
    run.add_argument(
        "--reset", action="store_true", help="empty all staging and result tables first"
    )
    rule = "number the survivors of reversals again; the store keeps this rule for later commands"
    run.add_argument("--resequence", action=argparse.BooleanOptionalAction, help=rule)
    command(_close, "store", "feeds", "reports", "date", "separator", "settings")
    command(_reload, "store", "feeds", "settings")
    command(_provisional, "store", "feeds", "start", "end", "settings")
    command(_verify, "store", "settings")
    command(_consolidate, "reports", "separator", "single-files")
    command(_restore, "store", "reports", "separator")
    command(_queries)
    query = command(_query)
    query.add_argument("name", choices=all_queries(), metavar="NAME")
    query.add_argument(
        "--tables", required=True, help="a store, or a folder of <table>.parquet"
    )
    query.add_argument("--output", help="new Parquet folder for the result")
    stream = command(_stream, "store", "settings")
    stream.add_argument("job", choices=STREAMING_JOBS)
    stream.add_argument(
        "--inbox", required=True, help="folder in which files or staging rows arrive"
    )
    stream.add_argument(
        "--every",
        type=int,
        metavar="SECONDS",
        help="keep running, with a batch this often",
    )
    return parser
