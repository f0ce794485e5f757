"""Shared model utilities: a classifier over categorical features and a date-based train/holdout split."""

from collections.abc import Mapping
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenbooks.schema import DATE
from evenbooks.session import create_local_df
from evenbooks.sources.scratch import materialize

HOLDOUT_DAYS = 14


def is_holdout(last_date: date | None, days: int = HOLDOUT_DAYS) -> Column:
    """Flag rows in the ``days`` calendar days ending on ``last_date``. Models train only on earlier days."""
    return F.datediff(F.lit(last_date), DATE) < days


def train_classifier(
    examples: DataFrame,
    features: Mapping[str, Column],
    label: Column,
    model_path: str,
    weight: Column | int = 1,
) -> None:
    """Fit a logistic regression of a boolean ``label`` on string ``features``, and save it to a new path.

    Identical examples are first aggregated into one weighted row. The fit is the same, and each
    iteration scans a table whose size barely depends on the number of examples.
    A pseudo-count of 0.5 per label keeps the fit defined when the training data is empty or single-class.
    ``weight`` is the number of examples that each input row represents.
    """
    feature_cols = [feature.alias(name) for name, feature in features.items()]
    weighted_df = examples.groupBy(
        *feature_cols, label.cast("double").alias("label")
    ).agg(F.sum(F.lit(weight)).alias("weight"))
    prior_df = create_local_df(
        examples.sparkSession, [(0.0, 0.5), (1.0, 0.5)], "label double, weight double"
    )
    stages = [
        FeatureHasher(
            inputCols=list(features), outputCol="features", numFeatures=1 << 14
        ),
        LogisticRegression(weightCol="weight", regParam=1e-3, maxIter=30, tol=1e-5),
    ]
    train_df = materialize(
        weighted_df.unionByName(prior_df, allowMissingColumns=True).hint("rebalance")
    )
    Pipeline(stages=stages).fit(train_df).save(model_path)


def with_probability(
    df: DataFrame, features: Mapping[str, Column], model_path: str, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the saved model's positive-class probability for each row."""
    scored = PipelineModel.load(model_path).transform(df.withColumns(dict(features)))
    return scored.select(
        *df.columns, vector_to_array(F.col("probability"))[1].alias(output_col)
    )


def categorical_feature(value: Column) -> Column:
    """Cast a column to a string feature, treating null as its own category."""
    return F.coalesce(value.cast("string"), F.lit("?"))


def signed_log_bucket(value: Column, base: float = 2.0) -> Column:
    """Bucket a number by sign and order of magnitude. Only zero maps to bucket 0."""
    return (
        F.signum(value) * F.ceil(F.log(base, F.abs(value.cast("double")) + 1))
    ).cast("int")
