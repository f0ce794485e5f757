"""Suggest matches for breaks whose ids differ by a single-character typo."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from evenbooks.functions.identifiers import is_non_empty
from evenbooks.plans.reconciliation import Reconciliation
from evenbooks.schema import COUNTERPART, DATE, FLOW, MATCH_KEY, PRIMARY
from evenbooks.sources.scratch import materialize

GROUP_KEY = (FLOW, DATE, "amount")


def find_single_edit_pairs(keys: DataFrame) -> DataFrame:
    """Return all primary/counterpart break id pairs at edit distance 1 with the same flow, date and amount.

    Uses symmetric deletion: each id is expanded into itself (``cut`` 0) and every single-character
    deletion. Ids one edit apart share a variant, and the deletion positions identify the edit type.
    The number of ids per variant is bounded by its length times the alphabet size, regardless of
    how many breaks have the same amount.
    """
    is_eligible = is_non_empty("id") & F.expr(
        "amount IS NOT NULL AND primary_breaks + counterpart_breaks > 0"
    )
    break_keys = materialize(
        keys.filter(is_eligible).select(
            *MATCH_KEY, "primary_breaks", "counterpart_breaks"
        )
    )

    def build_deletion_variants(side: str) -> DataFrame:
        exploded = break_keys.filter(f"{side}_breaks > 0").withColumn(
            "cut", F.expr("explode(sequence(0, length(id)))")
        )
        variant_expr = "IF(cut = 0, id, overlay(id PLACING '' FROM cut FOR 1)) AS rest"
        return exploded.selectExpr(
            *GROUP_KEY, variant_expr, f"id AS {side}_id", f"cut AS {side}_cut"
        )

    edit_kind = """CASE
        WHEN primary_id = counterpart_id THEN NULL
        WHEN primary_cut = 0 THEN 'insertion'
        WHEN counterpart_cut = 0 THEN 'deletion'
        WHEN counterpart_cut = primary_cut THEN 'substitution'
        WHEN counterpart_cut = primary_cut + 1
            AND substr(primary_id, primary_cut, 1) = substr(counterpart_id, counterpart_cut, 1) THEN 'swap'
    END AS edit_kind"""
    # Force a sort-merge join: Spark would decide to broadcast from the table size, but both exploded sides are far larger.
    joined = build_deletion_variants(PRIMARY).join(
        build_deletion_variants(COUNTERPART).hint("merge"), ["rest", *GROUP_KEY]
    )
    pairs = (
        joined.selectExpr(*GROUP_KEY, "primary_id", "counterpart_id", edit_kind)
        .dropna()
        .distinct()
    )
    pair_counts = [
        F.count("*").over(Window.partitionBy(name, *GROUP_KEY))
        for name in ("primary_id", "counterpart_id")
    ]
    return pairs.withColumn("unambiguous", F.greatest(*pair_counts) == 1)


def mistyped_id_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest matches for breaks whose ids differ by one substitution, transposition, insertion or deletion."""
    return find_single_edit_pairs(Reconciliation.from_folder(spark, data_dir).keys())
