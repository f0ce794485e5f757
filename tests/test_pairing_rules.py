"""Property-based tests for the two sequential pairing rules on small groups, without Spark."""

from itertools import product

from hypothesis import given, settings
from hypothesis import strategies as st

from evenbooks.operators.nearest_first import pair_queues
from evenbooks.operators.oldest_first import clear_queues
from tests.support.brute_force import match_greedily

MAX_TIME_GAP = 3
# Each run is a tuple of (is_primary, position or day, size).
RUNS = st.lists(
    st.tuples(st.booleans(), st.integers(0, 12), st.integers(1, 3)),
    min_size=1,
    max_size=14,
)


def expand_runs(runs, side):
    return [
        (run_idx, offset)
        for run_idx, (run_side, _, size) in enumerate(runs)
        if run_side == side
        for offset in range(size)
    ]


def expand_pairings(pairings):
    return sorted(
        ((p, i + offset), (c, j + offset))
        for p, i, c, j, size in pairings
        for offset in range(size)
    )


def greedy_pairs(runs):
    distances = {
        (p, c): abs(runs[p[0]][1] - runs[c[0]][1])
        for p, c in product(*(expand_runs(runs, s) for s in (1, 0)))
    }
    candidates = sorted(
        (distance, pair)
        for pair, distance in distances.items()
        if distance <= MAX_TIME_GAP
    )
    return sorted(match_greedily(pair for _, pair in candidates))


@settings(max_examples=300, deadline=None)
@given(RUNS)
def test_nearest_first_equals_greedy_matching(runs):
    pairings, undecided = pair_queues(
        *map(list, zip(*runs)), [False] * len(runs), MAX_TIME_GAP
    )
    assert expand_pairings(pairings) == greedy_pairs(runs)
    assert not undecided


@settings(max_examples=500, deadline=None)
@given(RUNS, st.integers(0, 12), st.integers(1, 3))
def test_tile_pairings_are_consistent_with_full_group(runs, boundary, runs_per_queue):
    """The tile owns positions below ``boundary`` and can pair the first ``runs_per_queue`` runs of each owned queue."""
    queue_ranks = [
        sum(other[:2] == run[:2] for other in runs[:idx])
        for idx, run in enumerate(runs)
    ]
    is_owned = [position < boundary for _, position, _ in runs]
    in_range = [position < boundary + MAX_TIME_GAP for _, position, _ in runs]
    visible_indices = [
        n
        for n in range(len(runs))
        if in_range[n] and queue_ranks[n] <= (runs_per_queue if is_owned[n] else 0)
    ]
    is_uncertain = [
        not is_owned[n] or queue_ranks[n] == runs_per_queue for n in visible_indices
    ]
    pairings, undecided = pair_queues(
        *([runs[n][field] for n in visible_indices] for field in range(3)),
        is_uncertain,
        MAX_TIME_GAP
    )
    decided = {
        ((visible_indices[p], i), (visible_indices[c], j))
        for (p, i), (c, j) in expand_pairings(pairings)
    }
    undecided_queues = {runs[visible_indices[run_idx]][:2] for run_idx, _ in undecided}
    assert decided <= set(greedy_pairs(runs))
    for pair in set(greedy_pairs(runs)) - decided:
        assert all(
            runs[run_idx][:2] in undecided_queues
            for run_idx, _ in pair
            if is_owned[run_idx]
        )


@settings(max_examples=300, deadline=None)
@given(RUNS)
def test_oldest_first_equals_record_level_fifo_matching(runs):
    runs = sorted(runs, key=lambda run: run[1])
    pending, expected = [], []
    for record in sorted(expand_runs(runs, True) + expand_runs(runs, False)):
        is_primary, day, _ = runs[record[0]]
        candidates = [
            other
            for other in pending
            if runs[other[0]][0] != is_primary
            and 1 <= day - runs[other[0]][1] <= MAX_TIME_GAP
        ]
        if candidates:
            pending.remove(candidates[0])
            expected.append(
                (record, candidates[0]) if is_primary else (candidates[0], record)
            )
        else:
            pending.append(record)
    assert expand_pairings(
        clear_queues(*map(list, zip(*runs)), max_days=MAX_TIME_GAP)
    ) == sorted(expected)
