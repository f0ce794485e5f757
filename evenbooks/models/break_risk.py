"""Predict the risk that a transaction will have no same-day posting, before the counterpart ledger arrives."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evenbooks.models.learning import (
    categorical_feature,
    is_holdout,
    signed_log_bucket,
    train_classifier,
    with_probability,
)
from evenbooks.operators.matching import has_outcome, is_approved
from evenbooks.plans.reconciliation import Reconciliation
from evenbooks.schema import BREAK, DATE, FLOW, MATCH_KEY
from evenbooks.sources.scratch import materialize, create_scratch_folder


def _build_features() -> dict[str, Column]:
    """Build categorical transaction features from the primary ledger only."""
    event_time = F.col("event_time")
    features = {
        "flow": F.col(FLOW),
        "bank": F.col("other_bank"),
        "size": signed_log_bucket(F.col("amount")),
        "half_hour": F.hour(event_time) * 2 + F.floor(F.minute(event_time) / 30),
        "days_late": signed_log_bucket(F.datediff(DATE, event_time.cast("date"))),
        "repeat": F.least(F.col("rn"), F.lit(3)),
        "placeholder_id": F.col("id") == "",
    }
    return {name: categorical_feature(value) for name, value in features.items()}


def build_risk_examples(reconciliation: Reconciliation) -> DataFrame:
    """Return approved transactions with a non-null id and amount, labelled with ``is_break``."""
    matchable_df = (
        reconciliation.rows("event_time", "other_bank")
        .filter(is_approved())
        .dropna(subset=["id", "amount"])
    )
    return matchable_df.select(
        *MATCH_KEY,
        "rn",
        "event_time",
        "other_bank",
        has_outcome(BREAK).alias("is_break"),
    )


def train_risk_model(examples: DataFrame, model_path: str) -> None:
    """Train on historical examples and save the model to ``model_path``, which must not exist."""
    train_classifier(examples, _build_features(), F.col("is_break"), model_path)


def score_risk(transactions: DataFrame, model_path: str) -> DataFrame:
    """Add a ``risk`` column with the saved model's break probability for each transaction."""
    return with_probability(transactions, _build_features(), model_path, "risk")


def train_and_score_holdout(
    reconciliation: Reconciliation, model_path: str
) -> DataFrame:
    """Train on the days before the holdout period, save the model to a new path, and score the holdout set."""
    examples = materialize(build_risk_examples(reconciliation))
    in_holdout = is_holdout(reconciliation.date_span()[1])
    train_risk_model(examples.filter(~in_holdout), model_path)
    return score_risk(examples.filter(in_holdout), model_path).select(
        *MATCH_KEY, "rn", "is_break", "risk"
    )


def break_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on all but the last two weeks, and score those weeks' transactions with the saved model."""
    return train_and_score_holdout(
        Reconciliation.from_folder(spark, data_dir),
        f"{create_scratch_folder(spark, 'model')}/break_risk",
    )
