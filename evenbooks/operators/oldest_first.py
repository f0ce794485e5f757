"""First-in, first-out (FIFO) matching of records across days."""

from collections import deque
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenbooks.operators.per_group import make_array_udf
from evenbooks.operators.runs import (
    PAIRINGS_TYPE,
    expand_pairings,
    collect_runs,
    with_pairings,
)


def pair_oldest_first(
    runs: DataFrame, keys: Sequence[str], date_column: str, max_days: int
) -> DataFrame:
    """Pair each record with the oldest unmatched record on the other side from 1 to ``max_days`` days earlier.

    A key has only a few runs per day, so group size is bounded by the date range rather than the
    record count. Returns the output of :func:`~evenbooks.operators.runs.expand_pairings`.
    """
    groups = collect_runs(
        runs.withColumn("day_no", F.unix_date(date_column)),
        keys,
        [date_column],
        "day_no",
    )
    pairing_udf = make_array_udf(
        partial(clear_queues, max_days=max_days), PAIRINGS_TYPE
    )
    within_window = F.expr(f"runs[1].day_no - runs[0].day_no BETWEEN 1 AND {max_days}")
    return expand_pairings(
        with_pairings(
            groups,
            within_window,
            pairing_udf("runs.is_primary", "runs.day_no", "runs.size"),
        ),
        keys,
    )


def clear_queues(
    is_primary: list[bool], days: list[int], sizes: list[int], max_days: int
) -> list[tuple]:
    """Pair one key's runs, given in arrival order, using a FIFO queue of unmatched runs for each side."""
    queues = {True: deque(), False: deque()}
    consumed = [0] * len(sizes)
    pairings = []
    for run, (side, current_day) in enumerate(zip(is_primary, days)):
        opposite_queue = queues[not side]
        while opposite_queue and days[opposite_queue[0]] < current_day - max_days:
            opposite_queue.popleft()
        while (
            opposite_queue
            and days[opposite_queue[0]] < current_day
            and consumed[run] < sizes[run]
        ):
            oldest = opposite_queue[0]
            size = min(sizes[run] - consumed[run], sizes[oldest] - consumed[oldest])
            primary, counterpart = (run, oldest) if side else (oldest, run)
            pairings.append(
                (primary, consumed[primary], counterpart, consumed[counterpart], size)
            )
            consumed[run] += size
            consumed[oldest] += size
            if consumed[oldest] == sizes[oldest]:
                opposite_queue.popleft()
        if consumed[run] < sizes[run]:
            queues[side].append(run)
    return pairings
