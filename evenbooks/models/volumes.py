"""Daily volume forecasting and distribution drift scoring, to detect truncated, duplicated or incorrect files."""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from evenbooks.functions.times import explode_date_range
from evenbooks.models.learning import (
    HOLDOUT_DAYS,
    categorical_feature,
    is_holdout,
    signed_log_bucket,
)
from evenbooks.plans.normalize import normalize, standard_fields
from evenbooks.plans.reconciliation import Reconciliation
from evenbooks.schema import DATE, FLOW, PRIMARY
from evenbooks.sources.ledgers import Ledger
from evenbooks.sources.scratch import inline_or_materialize
from evenbooks.sources.tables import TableFolder, Tables, union_ledgers

DRIFT_DIMENSIONS = ("amount", "code", "bank", "time")
# Raw fields monitored for drift (when present in a ledger), mapped to their drift dimension.
MONITORED_FIELDS = {
    "response_code": "code",
    "message_type": "code",
    "reference": "code",
    "proc_code": "code",
    "merchant_code": "code",
    "origin_bank": "bank",
    "destination_bank": "bank",
}
# Converts a median absolute deviation to a standard deviation, assuming normally distributed data.
MAD_TO_SIGMA = 1.4826


def forecast_volumes(
    reconciliation: Reconciliation, days: int = HOLDOUT_DAYS, half_life: float = 21.0
) -> DataFrame:
    """Return each flow's ``actual`` volume for the last ``days`` days, with a ``forecast`` fitted on earlier days.

    The forecast is a level times two seasonal factors, one for the weekday and one for paydays (the
    first and last day of the month). The level is exponentially weighted, with ``half_life`` in days.
    """
    volumes = inline_or_materialize(
        reconciliation.records([PRIMARY])
        .groupBy(FLOW, DATE)
        .agg(F.count("*").alias("actual"))
    )
    first_date, last_date = volumes.agg(F.min(DATE), F.max(DATE)).first()
    is_training = ~is_holdout(last_date, days)
    calendar = explode_date_range(
        F.lit(first_date).cast("date"), F.lit(last_date).cast("date")
    )
    series = (
        volumes.filter(is_training).select(FLOW).distinct().withColumn(DATE, calendar)
    )
    series = series.join(volumes, [FLOW, DATE], "left").fillna(0, ["actual"])

    flow_window = Window.partitionBy(FLOW)
    weekday_window = Window.partitionBy(FLOW, F.dayofweek(DATE))
    is_pay_day = (F.dayofmonth(DATE) == 1) | (F.last_day(DATE) == F.col(DATE))
    recency_weight = F.pow(0.5, F.datediff(F.lit(last_date), DATE) / half_life)
    forecast = F.col("forecast")

    def rescale_forecast(window: WindowSpec, weight: Column) -> Column:
        """Scale the forecast to fit the window's training days. Add-one smoothing stabilizes sparse data."""
        weight = F.when(is_training, weight).otherwise(0)
        observed, expected = (
            F.sum(weight * count).over(window) for count in (F.col("actual"), forecast)
        )
        return forecast * (observed + 1) / (expected + 1)

    return (
        series.withColumn(
            "forecast", F.avg(F.when(is_training, F.col("actual"))).over(flow_window)
        )
        .withColumn(
            "forecast", rescale_forecast(weekday_window, (~is_pay_day).cast("int"))
        )
        .withColumn(
            "forecast", rescale_forecast(Window.partitionBy(FLOW, is_pay_day), F.lit(1))
        )
        .withColumn("forecast", rescale_forecast(flow_window, recency_weight))
        .filter(~is_training)
    )


def _bucket_field_values(rows: DataFrame, ledger: Ledger) -> DataFrame:
    """Unpivot to one row per staged row and monitored field, with the value's histogram ``bucket``."""
    fields = standard_fields(ledger.layout)
    monitored = [
        ("amount", "amount", signed_log_bucket(fields["amount"], base=3.0)),
        ("time", "hour", F.floor(F.hour(fields["event_time"]) / 2)),
        (
            "time",
            "days_late",
            F.signum(F.datediff(DATE, fields["event_time"].cast("date"))),
        ),
        *(
            (dimension, name, F.col(name))
            for name, dimension in MONITORED_FIELDS.items()
            if name in ledger.layout.fields
        ),
    ]
    buckets = [
        categorical_feature(value).alias(f"{dimension}:{name}")
        for dimension, name, value in monitored
    ]
    return normalize(rows, ledger, "table_name", DATE, *buckets).unpivot(
        ["table_name", DATE], None, "field", "bucket"
    )


def score_daily_drift(staging: Tables, threshold: float = 4.0) -> DataFrame:
    """Score, per table and date, how far the amount, code, bank and time distributions drift from other days.

    A field's distance is the cube root of the G statistic of the day's histogram against that of
    all other days, which is approximately normal (Wilson and Hilferty, 1931). Each score is the
    robust z-score of that distance, floored at zero. ``score`` is the highest of a day's scores
    and ``aspect`` names its dimension.
    """
    field_keys = ["table_name", "field"]
    rows = F.col("rows")
    histograms = (
        union_ledgers(staging, _bucket_field_values)
        .groupBy(*field_keys, "bucket", DATE)
        .agg(F.count("*").alias("rows"))
    )

    def weighted_log_ratio(window: WindowSpec) -> Column:
        return rows * F.log(rows / (F.sum(rows).over(window) - rows + 0.5))

    field_window = Window.partitionBy(*field_keys)
    distance = F.col("distance")
    median_distance = F.col("usual")
    # Floor sigma at the level of sampling noise, which applies however similar the days have been so far.
    min_sigma = (2 / 9) ** 0.5 / F.sqrt(F.greatest(median_distance, F.lit(1.0)))
    sigma = F.greatest(
        MAD_TO_SIGMA * F.median(F.abs(distance - median_distance)).over(field_window),
        min_sigma,
    )
    scores = (
        histograms.withColumn(
            "term", weighted_log_ratio(Window.partitionBy(*field_keys, "bucket"))
        )
        .groupBy(*field_keys, DATE)
        .agg(F.sum(rows).alias("rows"), F.sum("term").alias("terms"))
        .withColumn(
            "distance",
            F.cbrt(
                F.greatest(
                    2 * (F.col("terms") - weighted_log_ratio(field_window)), F.lit(0.0)
                )
            ),
        )
        .withColumn("usual", F.median(distance).over(field_window))
        .withColumn(
            "score",
            F.round(F.greatest((distance - median_distance) / sigma, F.lit(0.0)), 3),
        )
        .withColumn("aspect", F.substring_index("field", ":", 1))
    )
    score = F.col("score")
    return scores.groupBy("table_name", DATE).agg(
        F.max(rows).alias("row_count"),
        *(
            F.max(F.when(F.col("aspect") == dimension, score)).alias(
                f"{dimension}_score"
            )
            for dimension in DRIFT_DIMENSIONS
        ),
        F.max(score).alias("score"),
        F.max(F.when(score > 0, F.struct(score, "aspect")))["aspect"].alias("aspect"),
        (F.max(score) > threshold).alias("is_anomaly"),
    )


def daily_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each flow's daily volume for the last two weeks from the days before them."""
    return forecast_volumes(Reconciliation.from_folder(spark, data_dir))


def feed_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the distribution drift of each feed on each day."""
    return score_daily_drift(TableFolder(spark, data_dir))
