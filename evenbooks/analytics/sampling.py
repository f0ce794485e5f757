"""Monetary unit sampling of matched transactions for audits."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evenbooks.functions.amounts import to_money, integer_divide
from evenbooks.functions.times import to_year_month
from evenbooks.operators.ordered import with_running_values
from evenbooks.plans.reconciliation import Reconciliation
from evenbooks.schema import DATE, FLOW, MATCH_KEY
from evenbooks.sources.scratch import broadcast_if_small, materialize


def draw_monetary_unit_sample(
    reconciliation: Reconciliation, num_points: int = 60
) -> DataFrame:
    """Sample matches at evenly spaced points along the cumulative matched amount of each flow and month.

    Matches with the same key are contiguous and have the same amount, so the running total is
    computed per key, and integer division maps each sampling point to a match within its key.
    """
    stratum_cols = [FLOW, "month"]
    matches = reconciliation.keys().filter("matched > 0 AND amount > 0")
    value = to_money(to_money("amount") * F.col("matched")).alias("value")
    keys = materialize(
        matches.select(
            *MATCH_KEY, "cancelled", to_year_month(DATE).alias("month"), value
        )
    )
    totals = broadcast_if_small(
        keys.groupBy(*stratum_cols).agg(F.sum("value").alias("total"))
    )
    cumulative = with_running_values(
        keys, stratum_cols, [DATE, "id", "amount"], {"before": "value"}
    ).join(totals, stratum_cols)
    offset = F.col("before")
    total = F.col("total")
    amount = to_money("amount")

    def count_points_up_to(running_total: Column) -> Column:
        return integer_divide(running_total * num_points, total)

    first_point = count_points_up_to(offset) + 1
    last_point = count_points_up_to(offset + F.col("value"))
    match_number = (
        integer_divide(
            total * F.col("point") - offset * num_points - 1, amount * num_points
        )
        + 1
    )
    return (
        cumulative.filter(first_point <= last_point)
        .withColumn("point", F.explode(F.sequence(first_point, last_point)))
        .withColumns(
            {
                "rn": F.col("cancelled") + match_number,
                "running_amount": to_money(offset + amount * match_number),
            }
        )
        .groupBy(*MATCH_KEY, "rn", "month", "running_amount")
        .agg(F.count("*").cast("int").alias("hits"))
    )


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic sample of each month's matches, weighted by amount."""
    return draw_monetary_unit_sample(Reconciliation.from_folder(spark, data_dir))
