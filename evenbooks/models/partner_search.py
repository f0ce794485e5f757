"""Find each transaction's nearest counterpart per candidate class, for (amount, date, flow) groups that fit in a task.

Spark partitions the records by group and sorts them. Each transaction then moves from one delay bucket to
the next by binary search, so candidate pairs are counted or scored without being shuffled or materialized.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenbooks.operators.per_group import register_pickle_by_value
from evenbooks.schema import COUNTERPART, DATE, FLOW, MATCHED, PRIMARY
from evenbooks.session import tasks_for

GROUP_KEY = ("amount", DATE, FLOW)
CANDIDATE_FIELDS = ("id", "payer", "second")
CHUNK_ROWS = 50_000

# Number of bits needed for the difference in seconds between any two timestamps.
_TIME_BITS = 39
# A candidate class is a signed log2 delay bucket plus a same-payer flag. Either is None when unknown.
_BUCKETS = (*range(-_TIME_BITS, _TIME_BITS + 1), None)
_SAME_PAYER = (None, False, True)
CANDIDATE_CLASSES = [
    (bucket, same_payer) for same_payer in _SAME_PAYER for bucket in _BUCKETS
]

# Batches of (transaction row indices, candidate row indices, class index or count per pair).
CandidatePairs = Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]


def search(
    records: DataFrame, select_pairs: Callable[[pa.Table], CandidatePairs]
) -> DataFrame:
    """Pair transactions with each ``candidate`` chosen by ``select_pairs``. ``copies`` is the pair's weight."""
    register_pickle_by_value()

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _rebatch_by_group(batches):
            candidates = rows.select(CANDIDATE_FIELDS).to_struct_array()
            for txn_idx, cand_idx, counts in select_pairs(rows):
                paired = rows.take(txn_idx).append_column(
                    "candidate", candidates.take(cand_idx)
                )
                yield from paired.append_column("copies", pa.array(counts)).to_batches()

    shuffled = records.repartition(
        tasks_for(records.sparkSession, records.count()), *GROUP_KEY
    )
    sort_keys = [
        F.xxhash64(*GROUP_KEY),
        *GROUP_KEY,
        "payer",
        "second",
        "side",
        F.asc_nulls_last("id"),
    ]
    schema = records.select(
        "*", F.struct(*CANDIDATE_FIELDS).alias("candidate"), F.expr("1L AS copies")
    ).schema
    return shuffled.sortWithinPartitions(sort_keys).mapInArrow(
        search_partition, schema.toNullable()
    )


def every_class(rows: pa.Table) -> CandidatePairs:
    """Yield every candidate pair with a count of 1."""
    for txn_idx, cand_idx, _ in _find_nearest_per_class(rows):
        yield txn_idx, cand_idx, np.ones_like(cand_idx)


def counted_examples(rows: pa.Table) -> CandidatePairs:
    """Count true and false matches per flow and class, and yield one representative pair with each count."""
    flow = _factorize(rows[FLOW])
    ids = _factorize(rows["id"])
    matched = _equals_mask(rows["outcome"], MATCHED)
    first_txn, first_cand, counts = np.zeros(
        (3, (flow.max() + 1) * len(CANDIDATE_CLASSES) * 2), np.int64
    )
    for txn_idx, cand_idx, classes in _find_nearest_per_class(rows):
        keys = (flow[txn_idx] * len(CANDIDATE_CLASSES) + classes) * 2 + (
            matched[txn_idx] & (ids[txn_idx] == ids[cand_idx])
        )
        unseen = np.flatnonzero(counts[keys] == 0)
        new_keys, first_idx = np.unique(keys[unseen], return_index=True)
        first_txn[new_keys], first_cand[new_keys] = (
            txn_idx[unseen[first_idx]],
            cand_idx[unseen[first_idx]],
        )
        counts += np.bincount(keys, minlength=len(counts))
    yield first_txn[counts > 0], first_cand[counts > 0], counts[counts > 0]


def best_scored(
    scores: Mapping[str, Sequence[float]], rows: pa.Table
) -> CandidatePairs:
    """Yield each transaction's highest-scoring candidates, including ties.

    ``scores`` maps each flow to one score per entry of :data:`CANDIDATE_CLASSES`.
    """
    score_matrix = np.array([scores[name] for name in rows[FLOW].unique().to_pylist()])
    flow = _factorize(rows[FLOW])
    best_scores = np.full(rows.num_rows, -np.inf)
    top_pairs = []
    for txn_idx, cand_idx, classes in _find_nearest_per_class(rows):
        score = score_matrix[flow[txn_idx], classes]
        is_best = score >= best_scores[txn_idx]
        best_scores[txn_idx[is_best]] = score[is_best]
        top_pairs.append((txn_idx[is_best], cand_idx[is_best], score[is_best]))
    if top_pairs:
        txn_idx, cand_idx, score = map(np.concatenate, zip(*top_pairs))
        best_idx = np.flatnonzero(score == best_scores[txn_idx])
        for chunk in np.array_split(best_idx, len(best_idx) // CHUNK_ROWS + 1):
            yield txn_idx[chunk], cand_idx[chunk], np.ones_like(chunk)


def _find_nearest_per_class(rows: pa.Table) -> CandidatePairs:
    """Yield candidate pairs with their :data:`CANDIDATE_CLASSES` index, at most one per transaction in each batch."""
    group_start = _group_start_mask(rows, GROUP_KEY)
    payer_start = group_start | _group_start_mask(rows, ["payer"])
    group = np.cumsum(group_start)
    payer = np.cumsum(payer_start)
    second = rows["second"].fill_null(0).to_numpy()
    has_payer, has_time = (
        rows[name].is_valid().to_numpy() for name in ("payer", "second")
    )
    # Deduplicate counterparts that differ only in id. The sort order puts the smallest id first.
    is_candidate = _equals_mask(rows["side"], COUNTERPART) & (
        payer_start | _group_start_mask(rows, ["second", "side"])
    )
    is_primary = _equals_mask(rows["side"], PRIMARY)

    for same_payer, pool, mask in zip(
        _SAME_PAYER, (group, group, payer), (~has_payer, has_payer, has_payer)
    ):
        mask, pool_offset = mask & is_candidate, pool << _TIME_BITS
        excluded_payer = payer if same_payer is False else None
        class_offset = has_payer * _SAME_PAYER.index(same_payer) * len(_BUCKETS)
        earlier, later = (
            _CounterpartIndex(
                mask & has_time, pool, pool_offset + direction * second, excluded_payer
            )
            for direction in (1, -1)
        )
        for index, sign, min_gap in ((earlier, -1, 0), (later, 1, 1)):
            txn_idx = index.in_order(is_primary & has_time)
            while len(txn_idx):
                txn_idx, cand_idx = index.last_up_to(
                    txn_idx, index.position[txn_idx] - min_gap
                )
                delay_bits = np.frexp(
                    index.position[txn_idx] - index.position[cand_idx]
                )[1].astype(np.int64)
                yield txn_idx, cand_idx, class_offset[
                    txn_idx
                ] + _TIME_BITS + sign * delay_bits
                min_gap = 1 << delay_bits
        null_time_index = _CounterpartIndex(
            mask & ~has_time, pool, pool_offset, excluded_payer
        )
        pool_has_null_time = np.isin(pool, pool[mask & ~has_time])
        for index, txn_mask in (
            (null_time_index, pool_has_null_time),
            (earlier, ~pool_has_null_time & ~has_time),
        ):
            txn_idx = np.flatnonzero(is_primary & txn_mask)
            txn_idx, cand_idx = index.last_up_to(
                txn_idx, pool_offset[txn_idx] + (1 << (_TIME_BITS - 1))
            )
            yield txn_idx, cand_idx, class_offset[txn_idx] + _BUCKETS.index(None)


class _CounterpartIndex:
    """Index of counterpart rows sorted by ``position``. If ``payer`` is given, lookups skip same-payer rows."""

    def __init__(
        self,
        mask: np.ndarray,
        pool: np.ndarray,
        position: np.ndarray,
        payer: np.ndarray | None,
    ):
        self.pool = pool
        self.position = position
        self.payer = payer
        self.rows = self.in_order(mask)
        self.stops = position[self.rows]
        if payer is not None:
            is_run_start = np.diff(payer[self.rows], prepend=0) != 0
            self.way_past = (
                np.maximum.accumulate(np.arange(len(self.rows)) * is_run_start) - 1
            )

    def in_order(self, mask: np.ndarray) -> np.ndarray:
        return np.flatnonzero(mask)[np.argsort(self.position[mask], kind="stable")]

    def last_up_to(
        self, txn_idx: np.ndarray, upper_bound: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pair each transaction with its pool's last counterpart at or before ``upper_bound``; drop it if none."""
        if not len(self.rows):
            return self.rows, self.rows
        sorted_idx = np.searchsorted(self.stops, upper_bound, side="right") - 1
        if self.payer is not None:
            is_same_payer = (sorted_idx >= 0) & (
                self.payer[self.rows[sorted_idx]] == self.payer[txn_idx]
            )
            sorted_idx[is_same_payer] = self.way_past[sorted_idx[is_same_payer]]
        cand_idx = self.rows[sorted_idx]
        in_pool = (sorted_idx >= 0) & (self.pool[cand_idx] == self.pool[txn_idx])
        return txn_idx[in_pool], cand_idx[in_pool]


def _rebatch_by_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Combine sorted batches into chunks that end on ``GROUP_KEY`` boundaries."""
    buffered: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        if sum(map(len, buffered)) >= CHUNK_ROWS:
            with_prev_row = pa.Table.from_batches([buffered[-1][-1:], batch])
            for split_idx in np.flatnonzero(
                _group_start_mask(with_prev_row, GROUP_KEY)[1:]
            )[:1]:
                yield pa.Table.from_batches(
                    [*buffered, batch[:split_idx]]
                ).combine_chunks()
                buffered, batch = [], batch[split_idx:]
        buffered.append(batch)
    if buffered:
        yield pa.Table.from_batches(buffered).combine_chunks()


def _group_start_mask(rows: pa.Table, columns: Sequence[str]) -> np.ndarray:
    """Flag the first row and every row that differs from the previous one in any of ``columns``."""
    is_start = np.arange(rows.num_rows) == 0
    for name in columns:
        previous = rows[name][:-1]
        current = rows[name][1:]
        differs = pc.coalesce(
            pc.not_equal(previous, current),
            pc.xor(previous.is_null(), current.is_null()),
        )
        is_start[1:] |= np.asarray(differs, bool)
    return is_start


def _factorize(column: pa.ChunkedArray) -> np.ndarray:
    """Encode a column as integer codes in order of first appearance. Null gets its own code."""
    return (
        column.combine_chunks()
        .dictionary_encode(null_encoding="encode")
        .indices.to_numpy()
    )


def _equals_mask(column: pa.ChunkedArray, value: str) -> np.ndarray:
    return pc.equal(column, value).fill_null(False).to_numpy()
