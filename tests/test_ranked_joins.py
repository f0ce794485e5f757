"""Tests that finding primary and counterpart breaks in one pass matches the per-side anti joins."""

import re

from pyspark.sql import functions as F

from evenbooks.plans.reconciliation import Reconciliation
from evenbooks.steps.joins import RankedJoins, label_outcomes
from tests.support.compare import assert_same_rows, get_physical_plan, rows
from tests.support.effort import effort
from tests.support.records import original, posting, reversal, make_staging_tables


def test_label_outcomes_uses_one_shuffle_and_no_working_table(spark, data_dirs):
    with effort(spark) as metrics:
        plan = get_physical_plan(label_outcomes(spark, data_dirs["tangled"]))
    assert (len(re.findall(r"\bExchange ", plan)), metrics.written) == (1, 0)


def test_breaks_match_anti_joins_on_retries_and_null_keys(spark):
    retry_records = [original(1), original(1), reversal(1), posting(1)]
    settled_records = [original(2), posting(2), original(3), reversal(3), reversal(4)]
    null_key_records = [
        original(None),
        posting(None),
        original(5, None),
        reversal(5, None),
        posting(5, None),
    ]
    joins = RankedJoins.of(
        Reconciliation(
            make_staging_tables(
                spark, *retry_records, *settled_records, *null_key_records
            )
        )
    )
    breaks_by_stage = {
        "primary_breaks": joins.primary_breaks(),
        "counterpart_breaks": joins.counterpart_breaks(),
    }
    expected = [
        row
        for stage, df in breaks_by_stage.items()
        for row in rows(df.withColumn("stage", F.lit(stage)))
    ]
    assert len(expected) == 6
    assert_same_rows(joins.breaks(), expected)
