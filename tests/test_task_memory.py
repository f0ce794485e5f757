"""Tests for per-task memory usage while replaying a stream into the result tables."""

from pyspark.sql import functions as F

from evenbooks.plans.reconciliation import Reconciliation
from evenbooks.sources.ledgers import EBRA
from evenbooks.streaming.replay import replay_staging
from tests.support.compare import rows
from tests.support.effort import effort
from tests.support.records import DAY, NEXT_DAY, original, make_staging_tables


def test_clustered_detail_partitions_are_smaller_than_rows_per_task(spark, monkeypatch):
    monkeypatch.setattr("evenbooks.session.ROWS_PER_TASK", 1000)
    num_rows = 1000 * spark.sparkContext.defaultParallelism
    detail_df = Reconciliation(
        make_staging_tables(spark, *map(original, range(1, num_rows + 1)))
    ).detail(clustered=True)
    partition_sizes = [
        count for _, count in rows(detail_df.groupBy(F.spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == num_rows and max(partition_sizes) < 350


def test_splitting_history_into_batches_uses_no_sort_memory(spark):
    staging = make_staging_tables(
        spark, *(original(n, day=day) for n in range(50) for day in (DAY, NEXT_DAY))
    )
    batch_sizes = []

    def count_rows(streams, checkpoint):
        writer = streams[EBRA.table].writeStream.option(
            "checkpointLocation", checkpoint
        )
        return writer.foreachBatch(
            lambda batch_df, _: batch_sizes.append(batch_df.count())
        )

    with effort(spark) as metrics:
        replay_staging(staging, [EBRA], count_rows)
    assert len(batch_sizes) > 1 and sum(batch_sizes) == metrics.written == 100
    assert metrics.memory == 0
