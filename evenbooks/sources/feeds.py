"""Discover daily feed files by name and parse them into staging rows."""

import logging
import re
from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evenbooks.errors import AmbiguousFeedError
from evenbooks.functions import lines as text
from evenbooks.schema import DATE
from evenbooks.sources.filesystem import FileEntry, FileSystem, map_files_concurrently
from evenbooks.sources.ledgers import (
    LEDGER_BY_FEED,
    LEDGERS,
    PROCESSOR_LAYOUT,
    SCTEF,
    SENDERS,
    Layout,
    Ledger,
)
from evenbooks.sources.text_files import (
    TextPart,
    build_file_catalog,
    inspect_parts,
    parts_of,
    read_lines,
)

log = logging.getLogger(__name__)

SEPARATOR = ";"
# Map the two processor header names that contain a space to their staging column names.
HEADER_ALIASES = {"TXN AMT": "txn_amt", "PURGE DATE": "purge_date"}

BAD_HEADER = "bad_header"
BAD_RECORD = "bad_record"

_FEED_FILE_PATTERN = r"([A-Z0-9_]+)_((?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2})\.([a-z]+)"


def parse_feed_name(file_name: str) -> tuple[Ledger, date] | None:
    """Return the ledger and business date for a feed file name, or None if the name is not recognized."""
    match = re.fullmatch(_FEED_FILE_PATTERN, file_name)
    if (
        not match
        or match[1] not in LEDGER_BY_FEED
        or match[3] != LEDGER_BY_FEED[match[1]].extension
    ):
        return None
    try:
        return LEDGER_BY_FEED[match[1]], date.fromisoformat(match[2])
    except ValueError:
        return None


def map_header_to_columns(header: Column) -> Column:
    """Map a processor header line to an array of staging column names, in file order."""

    def to_staging_name(name: Column) -> Column:
        alias_cases = (
            F.when(name == alias, column) for alias, column in HEADER_ALIASES.items()
        )
        return F.coalesce(*alias_cases, text.ascii_lower(name))

    return F.transform(text.parse_header(header, SEPARATOR), to_staging_name)


def with_feed_metadata(files: DataFrame) -> DataFrame:
    """Add metadata columns derived from ``file_name`` and ``header_line``.

    ``feed`` and the business date are null for unrecognized files. ``places`` holds the header
    index of each processor field, and ``width`` is the header's column count. ``bad_header``
    flags processor headers with duplicate or unknown column names.
    """
    feed, day, extension = (
        F.regexp_extract("file_name", f"^{_FEED_FILE_PATTERN}\\z", group)
        for group in (1, 2, 3)
    )
    valid_file_types = [
        f"{name}.{ledger.extension}" for name, ledger in LEDGER_BY_FEED.items()
    ]
    business_date = F.when(
        F.concat_ws(".", feed, extension).isin(valid_file_types), day.try_cast("date")
    )
    header_names = map_header_to_columns(F.col("header_line"))
    known_names = F.array_intersect(header_names, F.lit(list(PROCESSOR_LAYOUT.fields)))
    return files.withColumns(
        {
            "feed": F.when(business_date.isNotNull(), feed),
            DATE: business_date,
            "places": text.find_header_indices(header_names, PROCESSOR_LAYOUT.fields),
            "width": F.size(header_names),
            BAD_HEADER: feed.isin(*SCTEF.feeds)
            & (F.size(known_names) < F.size(header_names)),
        }
    )


def _record_error(cells: Column) -> Column:
    is_malformed = (F.size(cells) > F.col("width")) | text.has_unclosed_quote(
        F.col("line"), SEPARATOR
    )
    return F.when(F.col(BAD_HEADER), BAD_HEADER).when(is_malformed, BAD_RECORD)


def with_parsed_fields(lines: DataFrame, layout: Layout) -> DataFrame:
    """Parse ``line`` into staging columns and add ``fault``, the validation error (if any) that blocks loading.

    The input must include feed metadata. The line is split in a separate projection so the split
    is evaluated only once, however many columns reference it.
    """
    line = F.col("line")
    if layout.delimited:
        lines = lines.withColumn("cells", text.split_fields(line, SEPARATOR))
        values = [
            text.unquote(F.expr(f"get(cells, places[{index}])"))
            for index in range(len(layout.fields))
        ]
        error = _record_error(F.col("cells"))
    else:
        values = text.split_fixed_width(line, layout.widths)
        error = F.lit(None).cast("string")
    parsed = lines.withColumns(
        {**dict(zip(layout.fields, values)), "fault": error}
    ).drop("cells")
    return parsed.withColumns(
        {name: text.replace_null_tokens(name) for name in layout.fields}
    )


def parse_lines(lines: DataFrame, ledger: Ledger) -> DataFrame:
    """Filter lines to a ledger's feeds and parse them. Errors are reported in ``fault`` rather than raised."""
    return with_parsed_fields(
        lines.filter(F.col("feed").isin(*ledger.feeds)), ledger.layout
    )


def read_feed_parts(
    spark: SparkSession, parts: Sequence[TextPart], ledger: Ledger
) -> DataFrame:
    """Read files and apply :func:`parse_lines` in a single scan, even if their headers differ."""
    return parse_lines(
        read_lines(parts, with_feed_metadata(build_file_catalog(spark, parts))), ledger
    )


def validate_processor_parts(
    spark: SparkSession, parts: Sequence[TextPart]
) -> list[TextPart]:
    """Validate processor files, setting each part's ``finding`` to the error (if any) that blocks loading.

    An invalid header is reported even if the file has no data rows.
    """
    catalog = with_feed_metadata(build_file_catalog(spark, parts))
    bad_header_uris = {
        uri for (uri,) in catalog.filter(BAD_HEADER).select("uri").collect()
    }
    validated = inspect_parts(
        parts, catalog, _record_error(text.split_fields(F.col("line"), SEPARATOR))
    )
    return [
        part._replace(finding=BAD_HEADER) if part.uri in bad_header_uris else part
        for part in validated
    ]


class FeedFolder:
    """Snapshot of the feed files present at construction time.

    ``folders`` maps each sender to its folder. It may also be a single root folder that contains the files
    directly or in per-sender subfolders; a file name found in both raises ``AmbiguousFeedError``. Files in
    the wrong sender's folder are logged and skipped, and unrecognized file names are ignored.
    """

    def __init__(self, spark: SparkSession, folders: str | Mapping[str, str]):
        root_entries = (
            FileSystem(spark, folders).entries(folders)
            if isinstance(folders, str)
            else []
        )
        folders = (
            {sender: f"{folders}/{sender}" for sender in SENDERS}
            if isinstance(folders, str)
            else folders
        )
        if folders.keys() != set(SENDERS):
            raise ValueError(f"give one folder for each of {', '.join(SENDERS)}")
        self.spark = spark
        self._fs = {
            sender: FileSystem(spark, folder) for sender, folder in folders.items()
        }
        self.listings = {
            sender: self._fs[sender].entries(folder)
            for sender, folder in folders.items()
        }
        self._entries: dict[str, FileEntry] = {
            entry.name: entry for entry in root_entries if parse_feed_name(entry.name)
        }
        for sender, entries in self.listings.items():
            for entry in entries:
                if feed := parse_feed_name(entry.name):
                    self._admit(entry, is_in_place=feed[0].sender == sender)

    def _admit(self, entry: FileEntry, is_in_place: bool) -> None:
        if not is_in_place:
            log.warning(
                "%s is in another sender's folder, from which it is not loaded",
                entry.path,
            )
        elif (existing := self._entries.setdefault(entry.name, entry)) != entry:
            raise AmbiguousFeedError([existing.path, entry.path])

    def dates(self) -> list[date]:
        """Return the business dates that have at least one feed file."""
        return sorted({parse_feed_name(name)[1] for name in self._entries})

    def missing(self, dates: Iterable[date]) -> list[str]:
        """Return the names of required files that are missing for ``dates``."""
        required = (
            name
            for day in dates
            for ledger in LEDGERS
            for name in ledger.file_names(day)
        )
        return [name for name in required if name not in self._entries]

    def parts(self, ledger: Ledger, dates: Iterable[date]) -> list[TextPart]:
        """Return the parts of a ledger's available files for ``dates``, including both clearing cycles."""
        entries = (
            self._entries[name]
            for day in dates
            for name in ledger.file_names(day)
            if name in self._entries
        )
        part_lists = map_files_concurrently(
            partial(parts_of, self._fs[ledger.sender], headed=ledger.layout.delimited),
            entries,
        )
        return [part for parts in part_lists for part in parts]

    def read(self, ledger: Ledger, dates: Iterable[date]) -> DataFrame:
        """Read a ledger's lines for ``dates``, with their staging columns, ``file_name`` and ``fault``."""
        return read_feed_parts(self.spark, self.parts(ledger, dates), ledger)
