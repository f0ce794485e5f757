"""Tests for the stream history in ``ArrivalStore`` and the rows read per batch. Edge-case rows are synthetic."""

import pytest
from pyspark.sql import functions as F

from evenbooks.plans.flows import DEFAULT_BANK, STANDARD_FLOWS
from evenbooks.schema import DATE
from evenbooks.sources.ledgers import EBRA, LEDGERS
from evenbooks.sources.scratch import materialize
from evenbooks.sources.tables import union_all
from evenbooks.streaming.arrivals import ArrivalStore
from tests.support.compare import assert_same_rows, rows
from tests.support.effort import effort
from tests.support.records import (
    DAY,
    NEXT_DAY,
    OUTGOING,
    TEST_PAYER,
    bank_record,
    original,
    posting,
    reversal,
    get_ledger_rows,
    make_staging_tables,
)

RECORDS = [
    make(n, day=day)
    for make in (original, posting, bank_record)
    for n in range(20)
    for day in (DAY, NEXT_DAY)
]


@pytest.fixture
def arrivals(spark, tmp_path):
    return ArrivalStore(spark, str(tmp_path / "arrivals"), STANDARD_FLOWS)


def make_batch(spark, *records):
    tagged_dfs = (
        df.withColumn("table_name", F.lit(name))
        for name, df in make_staging_tables(spark, *records).items()
    )
    return materialize(union_all(tagged_dfs, fill_missing=True))


def test_add_writes_batch_in_one_pass_and_reads_only_originals_for_indexes(
    spark, arrivals
):
    arrivals.add(make_batch(spark, *RECORDS), 1)
    batch_df = make_batch(spark, *RECORDS)
    with effort(spark) as metrics:
        assert arrivals.add(batch_df, 11) == {DAY, NEXT_DAY}
    assert metrics.written == len(RECORDS)
    assert metrics.read <= len(RECORDS) + 2 * len(get_ledger_rows(EBRA, RECORDS))


def test_each_staging_table_scans_only_its_own_rows(spark, arrivals):
    staging = arrivals.staging(arrivals.add(make_batch(spark, *RECORDS), 0))
    with effort(spark) as metrics:
        assert sum(len(rows(df)) for df in staging.values()) == len(RECORDS)
    assert metrics.read == len(RECORDS)


def test_add_preserves_nulls_and_duplicates_and_ignores_empty_or_replayed_batches(
    spark, arrivals
):
    first_batch = [
        original(None, None, **OUTGOING),
        posting(1),
        posting(1),
        reversal("", "12.5"),
        bank_record(None),
    ]
    second_batch = [
        posting(1),
        original(None, day=NEXT_DAY, **TEST_PAYER),
        bank_record(1, internal=True),
    ]
    assert arrivals.add(make_batch(spark, *first_batch), 0) == {DAY}
    assert arrivals.add(make_batch(spark), 1) == set()
    for _ in range(2):
        assert arrivals.add(make_batch(spark, *second_batch), 2) == {DAY, NEXT_DAY}
    staging = arrivals.staging([DAY, NEXT_DAY])
    for ledger in LEDGERS:
        assert_same_rows(
            staging[ledger.table], get_ledger_rows(ledger, first_batch + second_batch)
        )
    assert arrivals.newly_screened_dates(
        arrivals.test_traces(DEFAULT_BANK.screen, until=2), 2
    ) == {DAY}


def test_history_not_partitioned_by_table_raises_instead_of_reading_as_empty(
    spark, arrivals
):
    mixed_df = make_batch(spark, original(), posting()).withColumn("batch", F.lit(0))
    mixed_df.write.partitionBy(DATE, "batch").parquet(f"{arrivals.folder}/rows")
    with pytest.raises(Exception, match="not kept by table"):
        rows(arrivals.staging([DAY])[EBRA.table])
