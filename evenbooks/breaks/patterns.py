"""Detect recurring break patterns, where fixing one root cause resolves many breaks."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evenbooks.functions.amounts import to_money, sum_amounts
from evenbooks.functions.identifiers import is_non_empty
from evenbooks.operators.matching import is_side
from evenbooks.operators.ordered import with_running_values
from evenbooks.operators.skew import skew_aware_join
from evenbooks.plans.flows import CLEARING_FLOWS
from evenbooks.plans.normalize import normalize
from evenbooks.plans.reconciliation import Reconciliation
from evenbooks.rematch.pairing import PAYER_FIELDS, pair_by_payer_and_time
from evenbooks.schema import COUNTERPART, DATE, FLOW, PRIMARY
from evenbooks.sources.ledgers import EBRA
from evenbooks.sources.scratch import materialize

# A trace number ends in a serial number whose sequence is shared by all channels.
SERIAL_DIGITS = 8


def find_recurring_differences(break_runs: DataFrame, min_cases: int = 3) -> DataFrame:
    """Return the recurring amount differences between postings and their transactions, per flow.

    A case is an id with exactly one break on each side on a date, ignoring null amounts.
    ``difference`` is the counterpart amount minus the primary amount.
    """
    sides = (PRIMARY, COUNTERPART)
    per_id = (
        break_runs.filter(is_non_empty("id") & F.isnotnull("amount"))
        .groupBy("id", DATE, FLOW)
        .agg(
            F.sum("size").alias("breaks"),
            *(
                F.max(F.when(is_side(side), to_money("amount"))).alias(side)
                for side in sides
            ),
        )
    )
    cases = per_id.filter("breaks = 2 AND primary <> counterpart")
    patterns = cases.groupBy(
        FLOW, F.expr("counterpart - primary").alias("difference")
    ).agg(
        F.count("*").alias("cases"),
        F.min(DATE).alias("first_date"),
        F.max(DATE).alias("last_date"),
    )
    total = to_money(F.col("difference") * F.col("cases"))
    return patterns.filter(F.col("cases") >= min_cases).withColumn(
        "total_difference", total
    )


def find_id_shifts(
    breaks: DataFrame,
    transactions: DataFrame,
    min_pairs: int = 3,
    max_shift: int = 3,
    max_gap: int = 20,
) -> DataFrame:
    """Return one row per run of postings booked under the ids of neighbouring transactions.

    Breaks are paired by payer, amount and time. A pair is shifted if the posting's id appears in
    ``transactions`` on the same date and is at most ``max_shift`` serial numbers away. Each run has a single
    ``direction``, -1 or 1, and ends when the next shifted pair is more than ``max_gap`` serial numbers away.
    """

    def parse_serial(side: str) -> Column:
        id_col = F.col(f"{side}.id")
        return F.when(
            id_col.rlike(r"^[0-9]+\z"),
            F.right(id_col, F.lit(SERIAL_DIGITS)).try_cast("bigint"),
        )

    shift = parse_serial(COUNTERPART) - parse_serial(PRIMARY)
    group_cols = [FLOW, DATE, "direction"]
    pairs = pair_by_payer_and_time(materialize(breaks)).filter(
        F.abs(shift).between(1, max_shift)
    )
    direction = F.signum(shift).cast("int").alias("direction")
    pairs = pairs.select(
        FLOW,
        DATE,
        direction,
        parse_serial(PRIMARY).alias("serial"),
        "counterpart.id",
        "amount",
    )
    shifted = skew_aware_join(
        materialize(pairs),
        transactions.select(DATE, "id").distinct(),
        ["id", DATE],
        "left_semi",
    )
    amount = sum_amounts().alias("amount")
    per_serial = materialize(
        shifted.groupBy(*group_cols, "serial").agg(F.count("*").alias("pairs"), amount)
    )
    run_start = F.expr(f"IF(serial - previous <= {max_gap}, NULL, serial) AS opens")
    flagged = materialize(
        with_running_values(
            per_serial, group_cols, ["serial"], latest={"previous": "serial"}
        ).select("*", run_start)
    )
    runs = with_running_values(
        flagged, group_cols, ["serial"], latest={"opened": "opens"}
    )
    return (
        runs.groupBy(*group_cols, F.coalesce("opens", "opened").alias("first_serial"))
        .agg(
            F.max("serial").alias("last_serial"), F.sum("pairs").alias("pairs"), amount
        )
        .filter(
            (F.col("pairs") >= min_pairs)
            & (F.col("first_serial") < F.col("last_serial"))
        )
    )


def recurring_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fees and rounding applied by only one ledger, to help choose a matching tolerance."""
    return find_recurring_differences(
        Reconciliation.from_folder(spark, data_dir).break_runs()
    )


def shifted_id_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of postings booked under neighbouring ids, which suggest an out-of-sync sequence counter."""
    reconciliation = Reconciliation.from_folder(spark, data_dir, CLEARING_FLOWS)
    clearing_log = normalize(reconciliation.staged(EBRA), EBRA, DATE, "id", "short_id")
    transactions = clearing_log.selectExpr(DATE, "explode(array(id, short_id)) AS id")
    return find_id_shifts(reconciliation.breaks(*PAYER_FIELDS), transactions)
