"""Read and write multiple named text files as one DataFrame of lines.

Each name maps to a single file regardless of size. Large files are read in parallel, and written
in parallel as chunks that a final task concatenates. Use :func:`write_in_parts` to write a folder
of part files instead; both layouts are read the same way.
"""

import logging
import math
import shutil
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evenbooks.functions.lines import is_blank, strip_carriage_return
from evenbooks.operators.per_group import register_pickle_by_value
from evenbooks.operators.skew import explode_range
from evenbooks.session import ROWS_PER_TASK, create_local_df, tasks_for
from evenbooks.sources.filesystem import (
    FileEntry,
    FileSystem,
    create_in_task,
    escape_pattern,
    map_files_concurrently,
    open_on_executor,
)
from evenbooks.sources.scratch import broadcast_by_known_size

log = logging.getLogger(__name__)

LINES_PER_TASK_SETTING = "spark.evenbooks.linesPerTask"
REPLACEMENT_CHAR = "\N{REPLACEMENT CHARACTER}"
COPY_BUFFER_BYTES = 8 << 20


class TextPart(NamedTuple):
    """A physical file with its logical file name and optional header line.

    :func:`inspect_parts` sets ``finding`` and ``may_repeat_header`` (whether the header text may recur as a record).
    """

    file_name: str
    path: str
    uri: str
    header_line: str | None = None
    finding: str | None = None
    may_repeat_header: bool = True


def parts_of(fs: FileSystem, entry: FileEntry, headed: bool) -> list[TextPart]:
    """List the physical files of a file or folder entry, reading their header lines if ``headed`` is set."""

    def build_part(path: str) -> TextPart:
        return TextPart(
            entry.name,
            path,
            fs.uri(path),
            _read_header_line(fs, path) if headed else None,
        )

    if not entry.is_folder:
        return [build_part(entry.path)]
    return map_files_concurrently(
        build_part,
        [
            child.path
            for child in fs.entries(entry.path)
            if child.name.startswith("part-")
        ],
    )


def _read_header_line(fs: FileSystem, path: str) -> str:
    if (line := fs.first_line(path)) is None:
        log.warning("the first line of %s is too long to be a header", path)
        return REPLACEMENT_CHAR
    return line.decode("utf-8-sig", errors="replace")


def build_file_catalog(spark: SparkSession, parts: Iterable[TextPart]) -> DataFrame:
    """Build a DataFrame with one row per part, so that file-level values are computed once per file."""
    catalog_rows = [(part.uri, part.file_name, part.header_line) for part in parts]
    return create_local_df(
        spark, catalog_rows, "uri string, file_name string, header_line string"
    )


def read_lines(parts: Sequence[TextPart], catalog_df: DataFrame) -> DataFrame:
    """Read every non-blank ``line`` after the header, joined with its file's columns from ``catalog_df``.

    The catalog has one row per part, so it is usually broadcast and lines are not shuffled. A task
    cannot tell which line is first in a file, so the header is identified by its text. If that
    text recurs, as in a file that was appended to itself, the extra occurrences are restored as records.
    """
    records_df = _scan(parts, catalog_df).filter("NOT is_header").drop("is_header")
    parts_to_check = [
        part for part in parts if part.header_line and part.may_repeat_header
    ]
    if not parts_to_check:
        return records_df
    header_counts_df = (
        _scan(parts_to_check, catalog_df)
        .filter("is_header")
        .groupBy("uri", "line")
        .count()
    )
    repeated_headers_df = explode_range(
        header_counts_df, F.lit(2), F.col("count"), "copy"
    ).select("uri", "line")
    return records_df.unionByName(
        with_file_columns(repeated_headers_df, catalog_df, len(parts))
    )


def inspect_parts(
    parts: Sequence[TextPart], catalog_df: DataFrame, finding: Column
) -> list[TextPart]:
    """Scan all lines once, and annotate each part with any ``finding`` and whether its header repeats."""
    flagged_df = _scan(parts, catalog_df).filter(
        F.col("is_header") | finding.isNotNull()
    )
    per_part_df = flagged_df.groupBy("uri").agg(
        F.max(finding).alias("finding"), (F.count_if("is_header") > 1).alias("repeats")
    )
    results_by_uri = {
        uri: (text, repeats)
        for uri, text, repeats in per_part_df.filter(
            "finding IS NOT NULL OR repeats"
        ).collect()
    }
    results = (results_by_uri.get(part.uri, (None, False)) for part in parts)
    return [
        part._replace(finding=text, may_repeat_header=repeats)
        for part, (text, repeats) in zip(parts, results)
    ]


def read_raw_lines(spark: SparkSession, parts: Sequence[TextPart]) -> DataFrame:
    """Read each LF-delimited line as ``text``, with its file's ``uri`` and its split's start offset as ``block``."""
    text_df = spark.read.text(
        [escape_pattern(part.path) for part in parts], lineSep="\n"
    )
    return text_df.selectExpr(
        "_metadata.file_path AS uri",
        "_metadata.file_block_start AS block",
        "value AS text",
    )


def _scan(parts: Sequence[TextPart], catalog_df: DataFrame) -> DataFrame:
    lines = read_raw_lines(catalog_df.sparkSession, parts).select(
        "uri", strip_carriage_return(F.col("text")).alias("line")
    )
    enriched_df = with_file_columns(
        lines.filter(~is_blank(F.col("line"))), catalog_df, len(parts)
    )
    return enriched_df.withColumn(
        "is_header",
        F.col("line").eqNullSafe(strip_carriage_return(F.col("header_line"))),
    )


def with_file_columns(
    df: DataFrame, catalog_df: DataFrame, num_files: int
) -> DataFrame:
    """Join the catalog columns on ``uri``, failing instead of dropping rows whose file is not in the catalog."""
    catalog_check = F.assert_true(
        F.isnotnull("file_name"), F.concat(F.lit("unlisted file "), "uri")
    )
    return df.join(
        broadcast_by_known_size(catalog_df, num_files), "uri", "left"
    ).filter(catalog_check.isNull())


def write_text_files(
    lines: DataFrame,
    folder: str,
    get_header: Callable[[str], str | None],
    always: Iterable[str] = (),
    line_counts: Mapping[str, int] | None = None,
) -> dict[str, int]:
    """Write each ``line`` to its ``file_name`` and return the ``line_counts`` per file, computing them if not given.

    Lines are sorted only if they have a numeric ``place`` column. Files listed in ``always`` are written
    even if they have no lines. Existing files with the same names are overwritten. An existing folder
    with such a name is moved into a new sibling ``_replaced-*`` folder for manual cleanup.
    """
    fs = FileSystem(lines.sparkSession, folder)
    if line_counts is None:
        line_counts = dict(lines.groupBy("file_name").count().collect())
    line_counts = {**dict.fromkeys(always, 0), **line_counts}
    for name in line_counts:
        if {"", ".", ".."} & set(name.split("/")):
            raise ValueError(f"{name!r} does not name a file inside the folder")
    with fs.temporary_folder(f"{folder}/_writing") as temp_dir:
        chunk_paths = _write_chunks(
            lines, line_counts, get_header, f"{temp_dir}/pieces"
        )
        merged_paths = _concatenate_chunks(lines.sparkSession, chunk_paths, temp_dir)
        for subfolder in {name.rpartition("/")[0] for name in line_counts}:
            fs.make_folder(f"{folder}/{subfolder}")
        for entry in fs.entries(folder):
            if entry.is_folder and entry.name in line_counts:
                fs.publish(
                    entry.path,
                    backup_path := f"{fs.new_folder(f'{folder}/_replaced')}/{entry.name}",
                )
                log.warning(
                    "a file replaces the folder %s, which now lies at %s",
                    entry.name,
                    backup_path,
                )
        map_files_concurrently(
            lambda name: fs.publish(merged_paths[name], f"{folder}/{name}"),
            merged_paths,
        )
        map_files_concurrently(
            fs.write_empty,
            [f"{folder}/{name}" for name in line_counts.keys() - merged_paths.keys()],
        )
    return line_counts


def write_in_parts(lines: DataFrame, path: str, header: str | None) -> None:
    """Write the ``line`` column as a folder of part files, without a shuffle, overwriting any existing output."""
    text_df = lines.select("line")
    if header is not None:
        # The low 33 bits are the row index within a partition. One null line ensures a header even for empty input.
        is_first_row = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1) == 0
        text_df = text_df.unionByName(
            create_local_df(lines.sparkSession, [(None,)], "line string")
        )
        text_df = text_df.select(
            F.concat_ws("\n", F.when(is_first_row, header), "line")
        )
    text_df.write.mode("overwrite").option("maxRecordsPerFile", 0).text(path)


def _write_chunks(
    lines: DataFrame,
    line_counts: Mapping[str, int],
    get_header: Callable[[str], str | None],
    temp_dir: str,
) -> dict[str, list[str]]:
    """Write all chunks in parallel, with each file's header in its first chunk, and return ordered paths per file."""
    spark = lines.sparkSession
    lines_per_task = int(spark.conf.get(LINES_PER_TASK_SETTING, str(ROWS_PER_TASK)))
    chunk_counts = {
        name: max(math.ceil(line_count / lines_per_task), 1)
        for name, line_count in line_counts.items()
    }
    file_rows = zip(
        chunk_counts,
        accumulate(chunk_counts.values(), initial=0),
        chunk_counts.values(),
        map(get_header, chunk_counts),
    )
    files_df = create_local_df(
        spark, file_rows, "file_name string, first int, pieces int, header string"
    )
    sort_columns = ["place"] if "place" in lines.columns else []
    body_df = _assign_chunks(
        lines.join(broadcast_by_known_size(files_df, len(chunk_counts)), "file_name"),
        chunk_counts,
    )
    headers_df = files_df.dropna().selectExpr("first AS slot", "header AS line")
    (
        body_df.selectExpr(
            "first + piece AS slot", "true AS is_body", *sort_columns, "line"
        )
        .unionByName(headers_df, allowMissingColumns=True)
        .repartitionById(tasks_for(spark, sum(line_counts.values())), "slot")
        .sortWithinPartitions("slot", "is_body", *sort_columns)
        .select("slot", "line")
        .write.partitionBy("slot")
        .options(maxRecordsPerFile=0)
        .text(temp_dir)
    )
    file_name_by_slot = [
        name for name, count in chunk_counts.items() for _ in range(count)
    ]
    paths = FileSystem(spark, temp_dir).matching(
        f"{escape_pattern(temp_dir)}/slot=*/part-*"
    )
    chunk_paths: dict[str, list[str]] = {}
    for slot, path in sorted(
        (int(path.rsplit("/", 2)[1].removeprefix("slot=")), path) for path in paths
    ):
        chunk_paths.setdefault(file_name_by_slot[slot], []).append(path)
    return chunk_paths


def _assign_chunks(lines: DataFrame, chunk_counts: Mapping[str, int]) -> DataFrame:
    """Add each line's chunk index as ``piece``, using quantiles of ``place`` if present and a hash otherwise."""
    if not (
        multi_chunk_counts := [count for count in chunk_counts.values() if count > 1]
    ):
        return lines.withColumn("piece", F.lit(0))
    if "place" not in lines.columns:
        return lines.withColumn(
            "piece", F.expr("pmod(hash(line, spark_partition_id()), pieces)")
        )
    num_buckets = 4 * max(multi_chunk_counts)
    quantiles = F.percentile_approx(
        "place", [i / num_buckets for i in range(1, num_buckets)], 100 * num_buckets
    )
    bounds_df = (
        lines.filter("pieces > 1").groupBy("file_name").agg(quantiles.alias("bounds"))
    )
    # Approximate quantiles are non-deterministic, so collect them once to give retried tasks the same bounds.
    local_bounds_df = broadcast_by_known_size(
        lines.sparkSession.createDataFrame(bounds_df.toArrow(), bounds_df.schema),
        len(multi_chunk_counts) * num_buckets,
    )
    bucket_index = F.array_size(
        F.filter("bounds", lambda bound: bound < F.col("place"))
    )
    chunk_index = F.coalesce(
        F.floor(bucket_index * F.col("pieces") / num_buckets), F.lit(0)
    ).cast("int")
    return lines.join(local_bounds_df, "file_name", "left").withColumn(
        "piece", chunk_index
    )


def _concatenate_chunks(
    spark: SparkSession, chunk_paths: Mapping[str, Sequence[str]], temp_dir: str
) -> dict[str, str]:
    """Concatenate chunks as raw bytes, using one task per multi-chunk file, and return each complete file's path."""
    fs = FileSystem(spark, temp_dir)
    merged_paths = {name: paths[0] for name, paths in chunk_paths.items()}
    merge_tasks = []
    for name, paths in chunk_paths.items():
        if len(paths) > 1:
            merged_paths[name] = f"{temp_dir}/joined-{len(merge_tasks)}"
            merge_tasks.append(
                (
                    map_files_concurrently(fs.resolve, paths),
                    f"{fs.resolve(temp_dir)}/joined-{len(merge_tasks)}",
                )
            )

    def merge_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for sources, target in map(
                merge_tasks.__getitem__, batch["id"].to_pylist()
            ):
                with create_in_task(target) as output_file:
                    for source in sources:
                        with open_on_executor(source) as chunk_file:
                            shutil.copyfileobj(
                                chunk_file, output_file, COPY_BUFFER_BYTES
                            )
            yield batch

    if merge_tasks:
        register_pickle_by_value()
        spark.range(len(merge_tasks), numPartitions=len(merge_tasks)).mapInArrow(
            merge_chunks, "id bigint"
        ).collect()
    return merged_paths
