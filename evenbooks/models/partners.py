"""Suggest a partner for each transaction with a model trained on past matches, without using ids as features.

Any counterpart with the same flow, date and amount is a candidate. The model distinguishes candidates
only by their log-scale delay bucket and by whether the payer is the same, different or unknown. It is
therefore enough to score the nearest counterpart in each such class: this yields the same top
candidate and avoids generating all pairs for a common amount.
"""

from collections.abc import Callable
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evenbooks.functions.identifiers import normalize_check_letter, is_non_empty
from evenbooks.functions.times import epoch_seconds
from evenbooks.models.learning import (
    categorical_feature,
    is_holdout,
    signed_log_bucket,
    train_classifier,
    with_probability,
)
from evenbooks.models.partner_search import (
    CANDIDATE_CLASSES,
    GROUP_KEY,
    CandidatePairs,
    best_scored,
    counted_examples,
    every_class,
    search,
)
from evenbooks.operators.matching import has_outcome, is_approved, is_side
from evenbooks.operators.ordered import with_running_values
from evenbooks.operators.skew import hot_keys, skew_aware_join, split_by_keys
from evenbooks.plans.reconciliation import Reconciliation
from evenbooks.rematch.pairing import PAYER_FIELDS, payer
from evenbooks.schema import COUNTERPART, DATE, FLOW, MATCH_KEY, MATCHED, PRIMARY
from evenbooks.session import create_local_df
from evenbooks.sources.scratch import (
    materialize,
    materialize_with_cleanup,
    create_scratch_folder,
)

TRANSACTION_COLUMNS = (*MATCH_KEY, "rn", "outcome")

# Counterpart pools for each flow, date and amount: unknown payer, any known payer, and one specific payer.
_UNKNOWN = "'unknown'"
_KNOWN = "'known'"
_OWN = "'payer ' || payer"
_POOL_KEY = ("amount", "pool", DATE, FLOW)
# Each pool is sorted by time ascending (1) and descending (-1). Counterparts with no timestamp use direction 0.
_SEARCH_KEY = (*_POOL_KEY, "direction")


def build_pairing_records(reconciliation: Reconciliation) -> DataFrame:
    """Materialize the approved transactions and all counterparts, with ``payer`` and ``second`` where known."""
    rows = reconciliation.rows(*PAYER_FIELDS).filter("amount IS NOT NULL")
    normalized_payer = normalize_check_letter(
        F.when(is_non_empty(payer()), payer())
    ).alias("payer")
    return materialize(
        rows.filter(is_side(COUNTERPART) | (is_approved() & is_non_empty("id"))).select(
            *TRANSACTION_COLUMNS,
            "side",
            normalized_payer,
            epoch_seconds(F.col("event_time")).alias("second"),
        )
    )


def generate_partner_candidates(
    records: DataFrame, reducer: Callable[[pa.Table], CandidatePairs] = every_class
) -> DataFrame:
    """Return, per transaction, one row with a null ``candidate`` and one for the nearest counterpart in each class.

    A common amount has dozens of classes, so ``reducer`` can aggregate or score them within the search task.
    ``copies`` is the number of rows that each output row represents.
    """
    columns = (*TRANSACTION_COLUMNS, "payer", "second")
    candidates = records.filter(is_side(PRIMARY)).select(*columns)
    regular_records = records.select(*columns, "side").dropna(subset=list(GROUP_KEY))
    if (skewed_keys := hot_keys(regular_records, GROUP_KEY)) is not None:
        regular_records, hot_records = split_by_keys(regular_records, skewed_keys)
        hot_candidates = materialize_with_cleanup(
            records.sparkSession, partial(_generate_hot_key_candidates, hot_records)
        )
        candidates = candidates.unionByName(hot_candidates, allowMissingColumns=True)
    regular_candidates = search(regular_records, reducer).select(
        *columns, "candidate", "copies"
    )
    return regular_candidates.unionByName(
        candidates.withColumn("copies", F.lit(1)), allowMissingColumns=True
    )


def _generate_hot_key_candidates(records: DataFrame) -> DataFrame:
    """Generate candidates for (flow, date, amount) keys that have too many records for one task.

    Works like an as-of join: counterparts are sorted per pool and direction, and one probe row per class
    takes the nearest preceding one. In the known-payer pool, a probe skips counterparts with its own payer.
    """
    # Deduplicate counterparts that differ only by id, keeping the smallest id.
    postings = records.filter(is_side(COUNTERPART)).groupBy(
        FLOW, DATE, "amount", "side", "payer", "second"
    )
    postings = postings.agg(
        F.struct(F.min("id").alias("id"), "payer", "second").alias("candidate")
    )
    pool_expr = f"explode(IF(payer IS NULL, array({_UNKNOWN}), array({_KNOWN}, {_OWN}))) AS pool"
    pooled_postings = materialize(postings.selectExpr("*", pool_expr))
    search_rows = pooled_postings.selectExpr(
        "*", "explode(IF(second IS NULL, array(0), array(1, -1))) AS direction"
    )
    search_rows = search_rows.withColumn(
        "position", F.expr("coalesce(second * direction, 0)")
    )
    search_rows = with_running_values(
        search_rows,
        _SEARCH_KEY,
        ["position", "payer"],
        latest={"previous": "candidate"},
    )
    # Record the previous counterpart at each payer change, so a probe can skip consecutive rows with its own payer.
    search_rows = search_rows.withColumn(
        "way_past", F.expr("IF(previous.payer <> payer, previous, NULL)")
    ).drop("previous")

    transactions = records.filter(is_side(PRIMARY))
    timeline = materialize(
        _build_probes(transactions, pooled_postings).unionByName(
            search_rows, allowMissingColumns=True
        )
    )
    fill_columns = {"nearest": "candidate", "other": "way_past"}
    filled = with_running_values(
        timeline,
        _SEARCH_KEY,
        ["position", "side", "payer", "id", "rn", "bucket"],
        latest=fill_columns,
    )
    candidates = filled.filter(is_side(PRIMARY)).withColumn(
        "candidate",
        F.expr(f"IF(pool = {_KNOWN} AND nearest.payer = payer, other, nearest)"),
    )
    in_bucket = candidates.filter(
        F.isnotnull("candidate")
        & signed_log_bucket(_delay_seconds()).eqNullSafe(F.col("bucket"))
    )
    return in_bucket.select(*TRANSACTION_COLUMNS, "payer", "second", "candidate")


def _build_probes(transactions: DataFrame, pooled_postings: DataFrame) -> DataFrame:
    """Build a probe per transaction, pool and delay ``bucket`` that the pool spans, plus one for an unknown delay."""
    time_ranges = pooled_postings.groupBy(*_POOL_KEY).agg(
        F.min("second").alias("earliest"),
        F.max("second").alias("latest"),
        F.expr("bool_or(second IS NULL) AS untimed"),
    )
    pool_lookups = transactions.selectExpr(
        "*", f"explode(array_compact(array({_UNKNOWN}, {_KNOWN}, {_OWN}))) AS pool"
    )
    delay_buckets = F.sequence(
        *(
            signed_log_bucket(F.col(bound) - F.col("second"))
            for bound in ("earliest", "latest")
        )
    )
    null_bucket = F.array_repeat(
        F.lit(None).cast("int"), F.expr("int(untimed OR second IS NULL)")
    )
    direction = (
        "CASE WHEN bucket > 0 THEN -1 WHEN bucket IS NULL AND untimed THEN 0 ELSE 1 END"
    )
    nearest_delay = "bigint(sign(bucket)) * shiftleft(1L, abs(bucket)) DIV 2"
    return (
        skew_aware_join(pool_lookups, time_ranges, _POOL_KEY, "inner")
        .withColumn(
            "bucket",
            F.explode(F.concat(F.coalesce(delay_buckets, F.array()), null_bucket)),
        )
        .withColumn("direction", F.expr(direction))
        .withColumn(
            "position",
            F.expr(f"coalesce((second + {nearest_delay}) * direction, {2**63 - 1})"),
        )
        .drop("earliest", "latest", "untimed")
    )


def _delay_seconds() -> Column:
    return F.col("candidate.second") - F.col("second")


def _build_features() -> dict[str, Column]:
    return _build_class_features(
        signed_log_bucket(_delay_seconds()), F.col("payer") == F.col("candidate.payer")
    )


def _build_class_features(bucket: Column, same_payer: Column) -> dict[str, Column]:
    delay = categorical_feature(bucket)
    same_payer = categorical_feature(same_payer)
    return {
        "delay": delay,
        "delay_in_flow": F.concat_ws("|", FLOW, delay),
        "payer_in_flow": F.concat_ws("|", FLOW, same_payer),
        "delay_with_payer": F.concat_ws("|", same_payer, delay),
    }


def train_partner_model(candidates: DataFrame, model_path: str) -> None:
    """Train a classifier to identify the true partner. All candidates of a break are negative examples."""
    is_partner = has_outcome(MATCHED) & F.col("candidate.id").eqNullSafe(F.col("id"))
    copies = F.col("copies") if "copies" in candidates.columns else 1
    train_classifier(
        candidates.filter("candidate IS NOT NULL"),
        _build_features(),
        is_partner,
        model_path,
        copies,
    )


def score_candidate_classes(
    spark: SparkSession, flows: list[str], model_path: str
) -> dict[str, list[float]]:
    """Return, per flow, the saved model's probability for each of :data:`CANDIDATE_CLASSES`."""
    class_rows = [
        (flow, *candidate_class)
        for flow in flows
        for candidate_class in CANDIDATE_CLASSES
    ]
    classes = create_local_df(
        spark, class_rows, f"{FLOW} string, bucket int, same_payer boolean"
    )
    scored = with_probability(
        classes,
        _build_class_features(F.col("bucket"), F.col("same_payer")),
        model_path,
        "score",
    )
    scores = {row[:-1]: row.score for row in scored.collect()}
    return {
        flow: [
            scores[(flow, *candidate_class)] for candidate_class in CANDIDATE_CLASSES
        ]
        for flow in flows
    }


def suggest_partners(candidates: DataFrame, model_path: str) -> DataFrame:
    """Return each transaction's most likely candidate as ``suggested_id``, with its probability as ``score``."""
    scored = with_probability(candidates, _build_features(), model_path, "score")
    rank = F.struct(
        (-F.col("score")).alias("doubt"),
        _delay_seconds().isNull(),
        F.abs(_delay_seconds()),
        "candidate.id",
        "score",
    )
    best = F.min(F.when(F.isnotnull("candidate"), rank))
    return scored.groupBy(*TRANSACTION_COLUMNS).agg(
        best["id"].alias("suggested_id"),
        F.coalesce(best["score"], F.lit(0.0)).alias("score"),
    )


def train_and_suggest_holdout(
    reconciliation: Reconciliation, model_path: str
) -> DataFrame:
    """Train on the days before the holdout, save the model to a new path, and suggest partners for the holdout."""
    records = build_pairing_records(reconciliation)
    in_holdout = is_holdout(reconciliation.date_span()[1])
    train_partner_model(
        generate_partner_candidates(records.filter(~in_holdout), counted_examples),
        model_path,
    )
    scores = score_candidate_classes(
        records.sparkSession, [flow.name for flow in reconciliation.flows], model_path
    )
    return suggest_partners(
        generate_partner_candidates(
            records.filter(in_holdout), partial(best_scored, scores)
        ),
        model_path,
    )


def learned_match_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on all but the last two weeks, and suggest a partner for each transaction in those weeks."""
    model_path = f"{create_scratch_folder(spark, 'model')}/partners"
    return train_and_suggest_holdout(
        Reconciliation.from_folder(spark, data_dir), model_path
    )
