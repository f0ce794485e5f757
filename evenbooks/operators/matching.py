"""One-to-one matching of two ledgers, net of reversals.

Records that share a key are numbered from 1 on each side. Reversal k cancels original k,
and an uncancelled original k matches counterpart k. Three counts per key therefore determine
every outcome and no join is needed: totals come from an aggregation (:func:`count_by_side`,
:func:`derive_outcome_counts`), and row-level outcomes from one window (:func:`classify`).

Inputs must have a ``side`` column. A record with a null in its key never cancels or matches.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from evenbooks.operators.ordered import range_partition, with_running_values_skewed
from evenbooks.operators.skew import (
    explode_range,
    hot_keys,
    null_safe_join,
    split_by_keys,
)
from evenbooks.schema import (
    APPLIED,
    BREAK,
    COUNTERPART,
    MATCHED,
    ORPHAN,
    PRIMARY,
    REVERSAL,
    REVERSED,
)
from evenbooks.sources.scratch import materialize, drop_working_tables

SIDE_COUNTS = {"originals": PRIMARY, "reversals": REVERSAL, "postings": COUNTERPART}


def is_side(side: str) -> Column:
    return F.col("side") == side


def has_outcome(outcome: str) -> Column:
    return F.col("outcome") == outcome


def is_approved() -> Column:
    """True for a primary record that was not reversed."""
    return is_side(PRIMARY) & ~has_outcome(REVERSED)


def all_not_null(columns: Sequence[str]) -> Column:
    """True if none of the columns is null."""
    return reduce(and_, map(F.isnotnull, columns))


def count_by_side(
    records: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Count ``originals``, ``reversals`` and ``postings`` per key, along with any extra aggregates."""
    counts = (
        F.count_if(is_side(side)).alias(name) for name, side in SIDE_COUNTS.items()
    )
    return records.groupBy(*keys).agg(*counts, *extra_aggs)


def derive_outcome_counts(
    counts: DataFrame, matchable: Column, resequence: bool = False
) -> DataFrame:
    """Derive the number of records with each outcome from a key's three side counts.

    Uncancelled originals keep their occurrence numbers, so postings with the same number as a cancelled
    original are skipped (``passed_over``): two originals, one reversal and one posting give two breaks
    and no match. With ``resequence``, uncancelled originals are renumbered from 1, so that retry matches.
    """
    originals, reversals, postings = map(F.col, SIDE_COUNTS)
    cancelled = F.when(matchable, F.least(originals, reversals)).otherwise(0)
    skipped = F.lit(0).cast("bigint") if resequence else F.least(cancelled, postings)
    matched = F.when(
        matchable, F.least(originals - cancelled, postings - skipped)
    ).otherwise(0)
    return counts.withColumns(
        {"cancelled": cancelled, "passed_over": skipped, "matched": matched}
    ).selectExpr(
        "*",
        "originals - cancelled AS survivors",
        "reversals - cancelled AS orphans",
        "originals - cancelled - matched AS primary_breaks",
        "postings - matched AS counterpart_breaks",
    )


def classify(
    records: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    resequence: bool = False,
) -> DataFrame:
    """Assign each record an occurrence number ``rn``, an ``outcome``, and a ``link`` shared with its partner.

    ``order`` sorts the records within a key. Only the key, ``side`` and ``order`` columns are
    kept from the input, so tied records are interchangeable and the result does not depend
    on the input row order.
    """
    skewed_keys = hot_keys(records, keys)
    if skewed_keys is None:
        return classify_regular_keys(records, keys, order, resequence)
    regular_df, hot_df = split_by_keys(records, skewed_keys)
    return classify_regular_keys(regular_df, keys, order, resequence).unionByName(
        classify_hot_keys(hot_df, keys, order, resequence)
    )


def classify_regular_keys(
    records: DataFrame, keys: Sequence[str], order: Sequence[str], resequence: bool
) -> DataFrame:
    """Implement :func:`classify` with one shuffle and one sort, relying on the alphabetical order of the sides."""
    ordered_window = Window.partitionBy(*keys).orderBy("side", *order)
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    with_counts = records.select(
        *keys,
        "side",
        *order,
        F.row_number().over(ordered_window).alias("rn"),
        *(
            F.count_if(is_side(side)).over(unbounded_window).alias(name)
            for name, side in SIDE_COUNTS.items()
        ),
    )
    rn = f"rn - CASE side WHEN '{COUNTERPART}' THEN 0 WHEN '{PRIMARY}' THEN postings ELSE postings + originals END"
    return _with_outcomes(
        with_counts.withColumn("rn", F.expr(rn)), keys, order, resequence
    )


def classify_hot_keys(
    records: DataFrame, keys: Sequence[str], order: Sequence[str], resequence: bool
) -> DataFrame:
    """Implement :func:`classify` for a few hot keys: aggregate duplicates before the shuffle, then range-partition."""
    side_keys = [*keys, "side"]
    deduplicated = materialize(
        records.groupBy(*side_keys, *order).agg(F.count("*").alias("_copies"))
    )
    partitioned = range_partition(deduplicated, side_keys, order)
    drop_working_tables(deduplicated)
    counts = partitioned.groupBy(*keys).agg(
        *(
            F.sum(F.when(is_side(side), F.col("_copies")).otherwise(0)).alias(name)
            for name, side in SIDE_COUNTS.items()
        )
    )
    with_offsets = with_running_values_skewed(
        partitioned, side_keys, order or ["side"], {"_before": "_copies"}, {}
    )
    with_counts = null_safe_join(with_offsets, F.broadcast(counts), keys)
    numbered = explode_range(
        with_counts, F.expr("_before + 1"), F.expr("_before + _copies"), "rn"
    )
    return _with_outcomes(numbered, keys, order, resequence)


def _with_outcomes(
    numbered: DataFrame, keys: Sequence[str], order: Sequence[str], resequence: bool
) -> DataFrame:
    outcome = f"""CASE
        WHEN side = '{REVERSAL}' THEN IF(rn <= cancelled, '{APPLIED}', '{ORPHAN}')
        WHEN side = '{PRIMARY}' AND rn <= cancelled THEN '{REVERSED}'
        WHEN rn - IF(side = '{PRIMARY}', cancelled, passed_over) BETWEEN 1 AND matched THEN '{MATCHED}'
        ELSE '{BREAK}'
    END AS outcome"""
    link = f"""CASE
        WHEN side = '{COUNTERPART}' THEN rn
        WHEN side = '{PRIMARY}' AND rn > cancelled THEN rn - cancelled + passed_over
        ELSE -rn
    END AS link"""
    return derive_outcome_counts(numbered, all_not_null(keys), resequence).selectExpr(
        *keys, "side", *order, "rn", outcome, link
    )


def partner_value(column: str, side: str, keys: Sequence[str]) -> Column:
    """Return ``column`` from the record on ``side`` that matches or cancels a classified record, or null if none does.

    At most two records share a key and link, and they are already co-located after :func:`classify_regular_keys`.
    """
    is_partner = is_side(side) & ~F.col("outcome").isin(BREAK, ORPHAN)
    return F.max(F.when(is_partner, F.col(column))).over(
        Window.partitionBy(*keys, "link")
    )


def break_runs(outcome_counts: DataFrame) -> DataFrame:
    """Run-length encode each key's breaks as up to three runs of ``side``, ``first_rn`` and ``size``.

    Jobs that need no other field of a break can work on runs, regardless of how many duplicates a key has.
    """
    runs_expr = f"""stack(3,
        '{PRIMARY}', cancelled + matched + 1, primary_breaks,
        '{COUNTERPART}', 1L, passed_over,
        '{COUNTERPART}', passed_over + matched + 1, counterpart_breaks - passed_over
    ) AS (side, first_rn, size)"""
    return outcome_counts.selectExpr("*", runs_expr).filter("size > 0")
