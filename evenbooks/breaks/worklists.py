"""Worklists for prioritizing breaks by amount, age and affected customer."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from evenbooks.functions.amounts import to_money, sum_amounts
from evenbooks.functions.identifiers import normalize_check_letter, is_non_empty
from evenbooks.operators.matching import has_outcome, is_approved
from evenbooks.operators.skew import skew_aware_join
from evenbooks.plans.flows import CLEARING_FLOWS, OUTGOING_EFT
from evenbooks.plans.normalize import normalize
from evenbooks.plans.reconciliation import Reconciliation
from evenbooks.plans.routing import group_routes_by_ledger
from evenbooks.rematch.pairing import carry_forward, unpivot_pairs
from evenbooks.schema import BREAK, DATE, FLOW, MATCH_KEY
from evenbooks.sources.ledgers import EBRA, SCTEF
from evenbooks.sources.scratch import materialize

# Inclusive upper bound of each age bucket, in days. A final open-ended bucket holds anything older.
AGE_BUCKET_LIMITS = (1, 7, 30, 90)


def get_top_breaks(reconciliation: Reconciliation, top_n: int = 10) -> DataFrame:
    """Return the largest breaks per flow and date, with their ``share`` of that group's absolute unmatched amount."""
    breaks = materialize(
        reconciliation.breaks("origin_account", "event_time").filter(
            "amount IS NOT NULL"
        )
    )
    abs_amount = F.abs(to_money("amount"))
    # Filtering on the rank lets each task keep only its top N rows per group before the shuffle.
    rank = F.row_number().over(
        Window.partitionBy(FLOW, DATE).orderBy(
            abs_amount.desc(), "side", "id", "amount", "rn"
        )
    )
    top_breaks = breaks.withColumn("place", rank).filter(F.col("place") <= top_n)
    daily_totals = breaks.groupBy(FLOW, DATE).agg(
        F.sum(abs_amount).cast("double").alias("day_total")
    )
    share = F.try_divide(abs_amount.cast("double"), "day_total").alias("share")
    return top_breaks.join(daily_totals, [FLOW, DATE]).select(
        FLOW,
        DATE,
        "place",
        "side",
        "id",
        "amount",
        "rn",
        "origin_account",
        "event_time",
        share,
    )


def age_open_breaks(reconciliation: Reconciliation) -> DataFrame:
    """Return the count and amount of breaks still open after carry-forward matching, by age bucket."""
    runs = materialize(reconciliation.break_runs())
    cleared = unpivot_pairs(carry_forward(runs), DATE).selectExpr(
        FLOW, "side", DATE, "amount", "-1L AS size"
    )
    open_breaks = (
        runs.select(*cleared.columns)
        .unionByName(cleared)
        .groupBy(FLOW, "side", DATE)
        .agg(
            F.sum("size").alias("total"),
            sum_amounts(to_money("amount") * F.col("size")).alias("amount"),
        )
        .filter("total > 0")
    )
    age = F.datediff(F.lit(reconciliation.date_span()[1]), DATE)
    lower_bounds = (0, *(limit + 1 for limit in AGE_BUCKET_LIMITS))
    buckets = (
        F.when(age <= upper, f"{lower}-{upper}")
        for lower, upper in zip(lower_bounds, AGE_BUCKET_LIMITS)
    )
    return open_breaks.groupBy(
        FLOW,
        "side",
        F.coalesce(*buckets, F.lit(f"{lower_bounds[-1]}+")).alias("age_band"),
    ).agg(
        F.sum("total").alias("total"),
        sum_amounts().alias("amount"),
        F.min(DATE).alias("oldest_date"),
    )


def enrich_with_account_holders(reconciliation: Reconciliation) -> DataFrame:
    """Enrich processor breaks with the latest account holder in the clearing log as of the break date.

    Holder records and breaks are first aggregated to one row per account and date, so even a
    high-volume account's window partition has at most one row per day.
    """
    routes = group_routes_by_ledger(reconciliation.flows)[SCTEF]
    processor_recon = reconciliation.only(
        lambda flow: flow.name in {route.flow for route in routes}
    )
    is_processor_row = F.array(FLOW, "side").isin(
        [F.lit([route.flow, route.role]) for route in routes]
    )
    breaks = materialize(
        processor_recon.breaks("origin_account").filter(is_processor_row)
    )

    join_keys = ["origin_account", DATE]
    clearing_log = normalize(
        reconciliation.staging[EBRA.table],
        EBRA,
        *join_keys,
        "origin_rut",
        F.col("origin_name"),
    )
    holder = F.struct(
        "origin_rut", F.isnull("origin_name").alias("nameless"), "origin_name", DATE
    ).alias("holder")
    holder_records = clearing_log.filter(
        is_non_empty("origin_account") & is_non_empty("origin_rut")
    ).select(*join_keys, holder)
    account_window = Window.partitionBy("origin_account").orderBy(DATE)
    holders = (
        holder_records.unionByName(
            breaks.select(*join_keys, F.lit(True).alias("asked")),
            allowMissingColumns=True,
        )
        .groupBy(*join_keys)
        .agg(F.min("holder").alias("holder"), F.max("asked").alias("asked"))
        .withColumn("holder", F.last("holder", ignorenulls=True).over(account_window))
        .filter("asked")
    )
    return skew_aware_join(breaks, holders, join_keys).selectExpr(
        *MATCH_KEY,
        "rn",
        "origin_account",
        "holder.origin_rut AS holder_rut",
        "holder.origin_name AS holder_name",
        f"holder.{DATE} AS seen_date",
    )


def compute_customer_exposure(reconciliation: Reconciliation) -> DataFrame:
    """Sum the cleared amounts not credited or debited on the same day, for each bank customer with a break."""
    is_outgoing = F.col(FLOW) == OUTGOING_EFT
    is_break = has_outcome(BREAK)
    customer_rut = normalize_check_letter(
        F.when(is_outgoing, F.col("origin_rut")).otherwise(F.col("destination_rut"))
    )
    customer_key = (
        F.when(is_non_empty(customer_rut), customer_rut)
        .otherwise("UNKNOWN")
        .alias("customer_rut")
    )
    approved = reconciliation.rows("origin_rut", "destination_rut").filter(
        is_approved()
    )
    per_break_date = approved.groupBy(
        customer_key, F.when(is_break, F.col(DATE)).alias("break_date")
    ).agg(
        F.count("*").alias("rows"),
        F.count_if(is_break).alias("breaks"),
        sum_amounts(where=is_break & ~is_outgoing).alias("uncredited"),
        sum_amounts(where=is_break & is_outgoing).alias("undebited"),
    )
    per_customer = per_break_date.groupBy("customer_rut").agg(
        F.sum("rows").alias("approved_rows"),
        F.sum("breaks").alias("breaks"),
        sum_amounts("uncredited").alias("uncredited_amount"),
        sum_amounts("undebited").alias("undebited_amount"),
        F.count("break_date").alias("break_dates"),
        F.max("break_date").alias("last_break_date"),
    )
    return per_customer.filter("breaks > 0")


def largest_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten largest breaks per flow and date."""
    return get_top_breaks(Reconciliation.from_folder(spark, data_dir))


def break_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize open breaks by age bucket."""
    return age_open_breaks(Reconciliation.from_folder(spark, data_dir))


def break_holder_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the account holder for each processor break, since processor records identify only the account."""
    return enrich_with_account_holders(Reconciliation.from_folder(spark, data_dir))


def customer_break_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the cleared amounts that were not posted on the same day, per customer."""
    return compute_customer_exposure(
        Reconciliation.from_folder(spark, data_dir, CLEARING_FLOWS)
    )
