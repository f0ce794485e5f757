"""Data profiling and validation for the staging tables, including rows outside any flow's scope."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from evenbooks.functions.amounts import sum_amounts
from evenbooks.functions.identifiers import expected_check, normalize_check_letter
from evenbooks.functions.times import to_year_month
from evenbooks.operators.ordered import with_running_values
from evenbooks.plans.normalize import normalize_all
from evenbooks.schema import DATE
from evenbooks.sources.ledgers import (
    BANK_RECORD_LEDGERS,
    CLEARING_LOGS,
    LEDGERS,
    Ledger,
)
from evenbooks.sources.scratch import materialize
from evenbooks.sources.tables import TableFolder, Tables, union_ledgers

# SQL predicates on a standard transaction. Each is true for rows with a defect that affects matching.
MATCHING_RULES = {
    "missing_id": "id IS NULL",
    "zero_id": "id = ''",
    "non_digit_id": "id RLIKE '[^0-9]'",
    "missing_amount": "amount IS NULL AND NOT malformed",
    "malformed_amount": "malformed",
    "non_positive_amount": "amount <= 0",
    "invalid_time": "event_time IS NULL",
}


def profile_fields(staging: Tables) -> DataFrame:
    """Compute null counts, distinct counts, lengths and the most frequent value of every field, by month."""

    def unpivot_fields(df: DataFrame, ledger: Ledger) -> DataFrame:
        labelled_df = df.withColumns(
            {"table_name": F.lit(ledger.table), "month": to_year_month(DATE)}
        )
        return labelled_df.unpivot(
            ["table_name", "month"], list(ledger.layout.fields), "column_name", "value"
        )

    group_cols = ["table_name", "column_name", "month"]
    value_counts_df = (
        union_ledgers(staging, unpivot_fields)
        .groupBy(*group_cols, "value")
        .agg(F.count("*").alias("uses"))
    )
    value, frequency = F.col("value"), F.col("uses")
    most_frequent = F.min(
        F.when(value.isNotNull(), F.struct((-frequency).alias("rarity"), value))
    )
    return value_counts_df.groupBy(*group_cols).agg(
        F.sum(frequency).alias("row_count"),
        F.sum(F.when(value.isNull(), frequency).otherwise(0)).alias("null_count"),
        F.count(value).alias("distinct_count"),
        F.sum(F.when(value.rlike(r"^[0-9]+\z"), frequency).otherwise(0)).alias(
            "digit_count"
        ),
        F.min(F.length(value)).alias("min_length"),
        F.max(F.length(value)).alias("max_length"),
        most_frequent["value"].alias("top_value"),
        F.coalesce(-most_frequent["rarity"], F.lit(0)).alias("top_count"),
    )


def count_rule_violations(
    staging: Tables, rules: dict[str, str] = MATCHING_RULES
) -> DataFrame:
    """Count violations per table, date and rule. All rules are evaluated in a single pass."""
    records_df = normalize_all(
        staging, LEDGERS, "table_name", DATE, "id", "amount", "malformed", "event_time"
    )
    counts_df = records_df.groupBy("table_name", DATE).agg(
        F.count("*").alias("row_count"),
        *(
            F.count_if(F.expr(predicate)).alias(name)
            for name, predicate in rules.items()
        )
    )
    violations_df = counts_df.unpivot(
        ["table_name", DATE, "row_count"], list(rules), "rule_name", "violations"
    )
    return violations_df.filter("violations > 0").select(
        "table_name", DATE, "rule_name", "violations", "row_count"
    )


def validate_tax_ids(staging: Tables) -> DataFrame:
    """Count the occurrences of each distinct tax id and validate its check character once.

    The ``verdict`` is ``valid``, ``wrong_check``, or ``bad_shape`` if the id does not consist of
    digits, a hyphen and one check character.
    """
    records_df = normalize_all(
        staging,
        CLEARING_LOGS + BANK_RECORD_LEDGERS,
        DATE,
        "origin_rut",
        "destination_rut",
    )
    raw_ids_df = records_df.select(
        DATE, F.explode(F.array("origin_rut", "destination_rut")).alias("written")
    ).dropna()
    tax_id = F.col("tax_id")
    expected = F.col("expected_check")
    verdict = (
        F.when(expected.isNull(), "bad_shape")
        .when(tax_id.endswith(expected), "valid")
        .otherwise("wrong_check")
    )
    return (
        raw_ids_df.groupBy(normalize_check_letter("written").alias("tax_id"))
        .agg(
            F.count("*").alias("occurrences"),
            F.min(DATE).alias("first_date"),
            F.max(DATE).alias("last_date"),
        )
        .withColumn("expected_check", expected_check(tax_id))
        .withColumn("verdict", verdict)
    )


def compute_delivery_lags(staging: Tables) -> DataFrame:
    """Compute the distribution of days between a transaction and the file that reports it, per table and month."""
    records_df = normalize_all(
        staging, LEDGERS, "table_name", DATE, "amount", "event_time"
    )
    lag_days = F.datediff(DATE, F.col("event_time").cast("date")).alias("lag_days")
    lags_df = records_df.groupBy(
        "table_name", to_year_month(DATE).alias("month"), lag_days
    ).agg(F.count("*").alias("total"), sum_amounts().alias("amount"))
    month_window = Window.partitionBy("table_name", "month")
    non_null_count = F.sum(F.when(F.isnotnull("lag_days"), F.col("total")))
    cumulative_share = non_null_count.over(
        month_window.orderBy(F.asc_nulls_first("lag_days"))
    ) / non_null_count.over(month_window)
    return lags_df.withColumn("cumulative_share", cumulative_share)


def find_sequence_gaps(staging: Tables) -> DataFrame:
    """Return the ranges of missing numbers between each source's observed sequence numbers."""
    records_df = normalize_all(staging, BANK_RECORD_LEDGERS, "source", DATE, "trace")
    numbered_df = records_df.withColumn(
        "number",
        F.when(F.col("trace").rlike(r"^[0-9]{1,8}\z"), F.col("trace").cast("bigint")),
    )
    observed_df = (
        numbered_df.filter("number > 0")
        .groupBy("source", "number")
        .agg(F.min(DATE).alias("date_after"))
    )
    lag_cols = {"previous": "number", "date_before": "date_after"}
    lagged_df = with_running_values(
        materialize(observed_df), ["source"], ["number"], latest=lag_cols
    )
    return lagged_df.filter("number > previous + 1").selectExpr(
        "source",
        "previous + 1 AS gap_start",
        "number - 1 AS gap_end",
        "number - previous - 1 AS missing",
        "date_before",
        "date_after",
    )


def staging_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every staged field by month, to spot nulls, layout shifts and dominant values."""
    return profile_fields(TableFolder(spark, data_dir))


def staging_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staged rows whose id, amount or time is invalid for matching."""
    return count_rule_violations(TableFolder(spark, data_dir))


def tax_id_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize all tax ids in the feeds and validate their check characters."""
    return validate_tax_ids(TableFolder(spark, data_dir))


def late_record_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the delivery lag of each feed's records."""
    return compute_delivery_lags(TableFolder(spark, data_dir))


def sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the bank records' sequence numbers, which may indicate lost postings."""
    return find_sequence_gaps(TableFolder(spark, data_dir))
