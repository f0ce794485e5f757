"""An incremental ledger of open items, into which each period's breaks are merged exactly once."""

import re
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenbooks.functions.amounts import to_money
from evenbooks.functions.times import to_year_month
from evenbooks.plans.reconciliation import Reconciliation
from evenbooks.schema import DATE, FLOW, to_ddl
from evenbooks.sources.filesystem import FileSystem, escape_pattern
from evenbooks.sources.scratch import materialize, create_scratch_folder

ITEM_KEY = (FLOW, "id", "amount")

ITEM_SCHEMA = {
    FLOW: "string",
    "id": "string",
    "amount": "bigint",
    "primary_breaks": "bigint",
    "counterpart_breaks": "bigint",
    "first_date": "date",
    "last_date": "date",
}
FIRST_TOTAL = 8

_BATCH_NAME_PATTERN = r"[\w.-]+"


class _LedgerSegment(NamedTuple):
    """A ledger folder holding one batch or, if ``batch`` is None, a snapshot of all batches through ``number``."""

    number: int
    path: str
    batch: str | None


class OpenItemLedger:
    """A merge-on-read table with one row per flow, id and amount that has ever had a break.

    A merge writes only its own batch's items to a temporary folder, which is renamed to
    ``<number>-batch-<name>`` once complete. The folder names act as the commit log, so merges are
    atomic and idempotent. Reads aggregate the batches. To keep reads cheap, a compacted snapshot
    is also written to ``<number>-total`` whenever the batch count has doubled; all snapshots
    together are about twice the size of the latest. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._fs = FileSystem(spark, folder)

    def batches(self) -> list[str]:
        """Return the names of the merged batches, in merge order."""
        return [segment.batch for segment in self._parts() if segment.batch]

    def read(self) -> DataFrame:
        """Return the ledger as of the latest merge."""
        net_breaks = F.expr("primary_breaks - counterpart_breaks")
        state = (
            F.when(net_breaks == 0, "cleared")
            .when(net_breaks > 0, "awaiting_counterpart")
            .otherwise("awaiting_primary")
        )
        return self._items().withColumns(
            {
                "open_amount": to_money(to_money("amount") * net_breaks),
                "item_state": state,
            }
        )

    def merge(self, batch: str, keys: DataFrame) -> bool:
        """Merge the breaks from reconciled match keys. Return False without writing if ``batch`` was already merged."""
        if not re.fullmatch(_BATCH_NAME_PATTERN, batch):
            raise ValueError(
                f"a batch name may hold only letters, digits, '_', '.' and '-': {batch!r}"
            )
        if batch in (merged_batches := self.batches()):
            return False
        batch_number = len(merged_batches) + 1
        new_items = filter_open_item_keys(keys).withColumns(
            {"first_date": F.col(DATE), "last_date": F.col(DATE)}
        )
        self._publish(_aggregate_items(new_items), f"{batch_number:06}-batch-{batch}")
        if batch_number >= max(FIRST_TOTAL, 2 * self._last_total()):
            self._publish(self._items(), f"{batch_number:06}-total")
        return True

    def _items(self) -> DataFrame:
        snapshot_number = self._last_total()
        paths = [
            s.path
            for s in self._parts()
            if (s.number > snapshot_number if s.batch else s.number == snapshot_number)
        ]
        return _aggregate_items(
            self.spark.read.schema(to_ddl(ITEM_SCHEMA)).parquet(
                *map(escape_pattern, paths)
            )
        )

    def _publish(self, items: DataFrame, name: str) -> None:
        with self._fs.temporary_folder(f"{self.folder}/_merging") as temp_dir:
            items.write.parquet(f"{temp_dir}/items")
            self._fs.publish(f"{temp_dir}/items", f"{self.folder}/{name}")

    def _last_total(self) -> int:
        return max(
            (segment.number for segment in self._parts() if not segment.batch),
            default=0,
        )

    def _parts(self) -> list[_LedgerSegment]:
        pattern = rf"(\d+)-(?:total|batch-({_BATCH_NAME_PATTERN}))"
        candidates = (
            (re.fullmatch(pattern, entry.name), entry.path)
            for entry in self._fs.entries(self.folder)
        )
        return sorted(
            _LedgerSegment(int(match[1]), path, match[2])
            for match, path in candidates
            if match
        )


def _aggregate_items(items: DataFrame) -> DataFrame:
    return items.groupBy(*ITEM_KEY).agg(
        *(
            F.sum(count_col).alias(count_col)
            for count_col in ("primary_breaks", "counterpart_breaks")
        ),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )


def filter_open_item_keys(keys: DataFrame) -> DataFrame:
    """Return reconciled match keys with breaks that a later record could clear (non-null id and amount)."""
    return keys.filter("primary_breaks + counterpart_breaks > 0").dropna(
        subset=["id", "amount"]
    )


def open_item_ledger_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all breaks into an empty ledger in monthly batches, and return the ledger."""
    keys = filter_open_item_keys(Reconciliation.from_folder(spark, data_dir).keys())
    keys_by_month = materialize(
        keys.withColumn("month", to_year_month(DATE)).sortWithinPartitions("month")
    )
    ledger = OpenItemLedger(spark, create_scratch_folder(spark, "ledger"))
    for (month,) in sorted(keys_by_month.select("month").distinct().collect()):
        ledger.merge(month, keys_by_month.filter(F.col("month") == month))
    return ledger.read()
