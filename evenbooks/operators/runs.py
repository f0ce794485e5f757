"""Run-length encoding of records that differ only in their occurrence number.

A run is one row with a ``side``, a starting occurrence number ``first_rn`` and a record count ``size``.
Pairing runs instead of records makes a million duplicates cost as much as a single record.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from evenbooks.operators.matching import is_side
from evenbooks.operators.skew import explode_range
from evenbooks.schema import COUNTERPART, PRIMARY

MAX_RUN_SIZE = 100_000

# Return type of a pairing function. Each run is referenced by its index in the group and an offset into the run.
PAIRINGS_TYPE = "array<struct<primary: int, primary_offset: bigint, counterpart: int, counterpart_offset: bigint, size: bigint>>"


def encode_runs(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Run-length encode records that share ``columns`` and ``side`` and have consecutive ``rn`` values.

    Nearly all records are the first occurrence of their key. Those become runs of size one, and only the rest are shuffled.
    """
    first_occurrences_df = rows.filter("rn = 1").selectExpr(
        *columns, "side", "rn AS first_rn", "1L AS size"
    )
    duplicates_df = rows.filter("rn > 1").selectExpr(
        *columns, "side", "rn", f"rn div {MAX_RUN_SIZE} AS _block"
    )
    row_number = F.row_number().over(
        Window.partitionBy(*columns, "side", "_block").orderBy("rn")
    )
    duplicate_runs_df = (
        duplicates_df.withColumn("_island", F.col("rn") - row_number)
        .groupBy(*columns, "side", "_block", "_island")
        .agg(F.min("rn").alias("first_rn"), F.count("*").alias("size"))
    )
    return first_occurrences_df.unionByName(duplicate_runs_df.drop("_block", "_island"))


def expand_runs(runs_df: DataFrame) -> DataFrame:
    """Expand each run into one row per record, with its ``rn``."""
    first_rn = F.col("first_rn")
    return explode_range(runs_df, first_rn, first_rn + F.col("size") - 1, "rn").drop(
        "first_rn", "size"
    )


def to_run_struct(order: Sequence[str], *extra_cols: str) -> Column:
    """Build the struct that represents a run during pairing. The structs sort by ``order``."""
    return F.struct(
        *order, "first_rn", is_side(PRIMARY).alias("is_primary"), "size", *extra_cols
    )


def collect_runs(
    runs_df: DataFrame, keys: Sequence[str], order: Sequence[str], *extra_cols: str
) -> DataFrame:
    """Collect each group's ``runs`` into an array sorted by ``order``, keeping only groups with both sides.

    The caller must ensure that the number of runs per group is bounded.
    """
    groups_df = runs_df.groupBy(*keys).agg(
        F.sort_array(F.collect_list(to_run_struct(order, *extra_cols))).alias("runs")
    )
    return groups_df.filter(
        "array_contains(runs.is_primary, true) AND array_contains(runs.is_primary, false)"
    )


def with_pairings(
    groups_df: DataFrame, can_pair: Column, multi_run_pairings: Column
) -> DataFrame:
    """Add a ``pairings`` column to the groups from :func:`collect_runs`.

    Most groups have one run per side, which are paired if ``can_pair`` holds. Only larger groups evaluate ``multi_run_pairings``.
    """
    single_pairing_sql = """named_struct(
        'primary', int(runs[1].is_primary), 'primary_offset', 0L,
        'counterpart', int(runs[0].is_primary), 'counterpart_offset', 0L,
        'size', array_min(runs.size)
    )"""
    one_to_one_df = groups_df.filter((F.size("runs") == 2) & can_pair).withColumn(
        "pairings", F.array(F.expr(single_pairing_sql))
    )
    return one_to_one_df.unionByName(
        groups_df.filter(F.size("runs") > 2).withColumn("pairings", multi_run_pairings)
    )


def expand_pairings(groups_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Expand ``pairings`` into one row per record pair, with the ``primary`` and ``counterpart`` runs and the ``rn`` in each."""

    def resolve_pairing(pairing: Column) -> Column:
        runs_by_side = {
            side: F.col("runs")[pairing[side]] for side in (PRIMARY, COUNTERPART)
        }
        return F.struct(
            *(run.alias(side) for side, run in runs_by_side.items()),
            *(
                (run["first_rn"] + pairing[f"{side}_offset"]).alias(f"{side}_rn")
                for side, run in runs_by_side.items()
            ),
            pairing["size"].alias("size"),
        )

    pairings_df = groups_df.select(
        *keys, F.inline(F.transform("pairings", resolve_pairing))
    )
    exploded_df = explode_range(pairings_df, F.lit(0), F.col("size") - 1, "_step")
    rn_cols = {
        name: F.col(name) + F.col("_step") for name in ("primary_rn", "counterpart_rn")
    }
    return exploded_df.withColumns(rn_cols).drop("size", "_step")
