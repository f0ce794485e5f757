"""Greedy left-to-right selection of non-overlapping intervals, for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenbooks.operators.ordered import with_running_values
from evenbooks.sources.scratch import materialize, drop_working_tables


def select_non_overlapping(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Within non-null ``keys``, select the earliest interval, then the first that starts after it ends, and so on.

    ``intervals`` is a table with integer bounds ``first`` and ``last``; ``first`` must be unique within a group.
    An interval that overlaps no earlier one is always selected. Selection then propagates along successor
    pointers by pointer doubling, so a cluster of n overlapping intervals takes at most log n iterations.
    """
    keys = list(keys)
    # Sweep from right to left: an interval opens just beyond ``last`` and closes at ``first``.
    events = intervals.selectExpr(
        *keys, "first", "stack(2, -2 * last - 1, 1, NULL, -2 * first, -1, first)"
    )
    events = events.toDF(*keys, "first", "at", "step", "start")
    sweep = with_running_values(
        events,
        keys,
        ["at", "first"],
        sums={"covering": "step"},
        latest={"next": "start"},
    )
    links = materialize(
        sweep.groupBy(*keys, "first").agg(
            F.expr("-min(at) DIV 2 AS last"),
            F.expr("bool_or(step < 0 AND covering = 1) AS taken"),
            F.expr("max(IF(step > 0, next, NULL)) AS next"),
        )
    )
    while True:
        reached = (
            links.filter("taken")
            .selectExpr(*keys, "next AS first", "true AS reached")
            .distinct()
        )
        marked = links.join(reached, [*keys, "first"], "left")
        if marked.filter("reached AND NOT taken").isEmpty():
            return links.filter("taken").select(*keys, "first", "last")
        two_hop_links = marked.join(
            links.selectExpr(*keys, "first AS next", "next AS further"),
            [*keys, "next"],
            "left",
        )
        next_links = two_hop_links.selectExpr(
            *keys,
            "first",
            "last",
            "taken OR reached IS NOT NULL AS taken",
            "further AS next"
        )
        previous_links = links
        links = materialize(next_links)
        drop_working_tables(previous_links)
