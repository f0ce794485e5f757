"""Incremental index of the test originator's traces, so that a daily close avoids a full history scan.

Test traces from every staged date apply. The index stores each date partition's traces, keyed
by a fingerprint of its file names. Loading a date writes new files, so only partitions whose
fingerprint is missing from the index are scanned, and the index is never stale.
"""

import re
from collections.abc import Iterable
from datetime import date
from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenbooks.plans.flows import Screen
from evenbooks.plans.screening import ScreenedTraces, sent_by_originator
from evenbooks.schema import DATE
from evenbooks.session import create_local_df
from evenbooks.sources.filesystem import FileSystem

_VERSION_SCHEMA = f"{DATE} date, fingerprint string"


def load_indexed_traces(
    originals: DataFrame, screen: Screen, folder: str
) -> ScreenedTraces:
    """Refresh the index in ``folder`` and return the test traces in a stored log of original transactions."""
    spark = originals.sparkSession
    folder = f"{folder}/{_fingerprint([screen.origin_rut, screen.origin_account, screen.origin_name])}"
    fs = FileSystem(spark, folder)
    fs.make_folder(folder)
    reader = spark.read.schema(
        f"{_VERSION_SCHEMA}, trace_id string, sent boolean"
    ).option("recursiveFileLookup", True)
    versions = _get_partition_versions(originals)
    if unindexed := versions - set(
        map(
            tuple,
            reader.parquet(folder).select(DATE, "fingerprint").distinct().collect(),
        )
    ):
        test_records = originals.filter(
            F.col(DATE).isin([day for day, _ in unindexed]) & sent_by_originator(screen)
        )
        traces = test_records.select(
            DATE, "trace_id", F.lit(True).alias("sent")
        ).distinct()
        unindexed_df = create_local_df(spark, unindexed, _VERSION_SCHEMA)
        # A marker row with a null trace records that a date was scanned, even if it had no test traces.
        entries = traces.join(F.broadcast(unindexed_df), DATE).unionByName(
            unindexed_df, allowMissingColumns=True
        )
        with fs.temporary_folder(f"{folder}/_adding") as tmp_dir:
            entries.write.parquet(f"{tmp_dir}/entries")
            fs.publish(
                f"{tmp_dir}/entries",
                f"{folder}/{_fingerprint(sorted(digest for _, digest in unindexed))}",
            )
    valid_df = F.broadcast(create_local_df(spark, versions, _VERSION_SCHEMA))
    return ScreenedTraces.of(
        reader.parquet(folder)
        .filter("sent")
        .join(valid_df, valid_df.columns, "left_semi"),
        screen,
    )


def _get_partition_versions(originals: DataFrame) -> set[tuple[date, str]]:
    files_by_date: dict[str, list[str]] = {}
    for path in sorted(originals.inputFiles()):
        day, file_name = re.search(rf"/{DATE}=([0-9-]+)/([^/]+)$", path).groups()
        files_by_date.setdefault(day, []).append(file_name)
    return {
        (date.fromisoformat(day), _fingerprint([day, *files]))
        for day, files in files_by_date.items()
    }


def _fingerprint(values: Iterable[str]) -> str:
    return sha256("\n".join(values).encode()).hexdigest()[:24]
