"""Exact top-k inner products from an impact-ordered index, score at a time (Anh and Moffat, 2006).

Each dimension's postings are grouped into segments of one sign and quantised magnitude. A query
works through the segments in descending order of impact and keeps an upper bound on every row's
score. It stops once those bounds prove that only a few rows can still be among the best, and
scores these exactly. Quantisation therefore affects the work done, and never the result.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenbooks.llm.arrays import ranges, run_bounds
from evenbooks.llm.vector_blocks import best_of, finite_vectors, search_in_blocks

IMPACT_LEVELS = 64
# The shares of a query's postings after which a proof is tried.
PROOF_POINTS = (0.25, 0.5, 0.7, 0.8, 0.9, 1.0)
# Reading stops when at most this share of the rows, beside k, remains possible.
RESCORED_SHARE = 0.05
# Below this squared length no inner product overflows 64 bits.
MAX_SQUARED_LENGTH = 9.2e18


class ImpactIndex:
    """Posting segments over an integer matrix. Zeros have no postings."""

    def __init__(self, matrix: np.ndarray):
        self.matrix = matrix
        self.postings_read = 0
        rows, dimensions = np.nonzero(matrix)
        values = matrix[rows, dimensions]
        step = np.abs(matrix).max(axis=0) // IMPACT_LEVELS + 1
        segments = (2 * dimensions + (values < 0)) * IMPACT_LEVELS + np.abs(
            values
        ) // step[dimensions]
        order = np.argsort(segments, kind="stable")
        bounds = run_bounds(segments[order])
        self._postings = rows[order]
        self._starts = bounds[:-1]
        self._sizes = np.diff(bounds)
        self._dimensions = dimensions[order[self._starts]]
        self._lowest = np.minimum.reduceat(values[order], self._starts).astype(
            np.float64
        )
        self._highest = np.maximum.reduceat(values[order], self._starts).astype(
            np.float64
        )

    def search(
        self, query: np.ndarray, k: int, skip: int
    ) -> tuple[np.ndarray, np.ndarray]:
        weights = query[self._dimensions]
        # The most that a segment can add to one of its rows; negative where the signs differ.
        impacts = np.maximum(weights * self._lowest, weights * self._highest)
        order = np.argsort(-np.abs(impacts))[: np.count_nonzero(impacts)]
        read = np.cumsum(self._sizes[order])
        rounding = 1e-9 * np.abs(impacts).sum()
        sums, done = np.zeros(len(self.matrix)), 0
        if skip >= 0:
            sums[skip] = -np.inf
        k = min(k, len(sums) - (skip >= 0))
        possible = np.zeros(0, np.int64)
        for share in PROOF_POINTS if k else ():
            until = np.searchsorted(read, share * read[-1:].sum(), side="right")
            self._accumulate(sums, order[done:until], impacts)
            done = until
            leaders = np.argpartition(sums, -k)[-k:]
            proven = (self.matrix[leaders] @ query).min()
            possible = np.flatnonzero(
                sums >= proven - self._most_to_come(order[done:], impacts) - rounding
            )
            if len(possible) <= k + RESCORED_SHARE * len(sums):
                break
        return best_of(possible, self.matrix[possible] @ query, k)

    def _accumulate(
        self, sums: np.ndarray, segments: np.ndarray, impacts: np.ndarray
    ) -> None:
        sizes = self._sizes[segments]
        rows = self._postings[ranges(self._starts[segments], sizes)]
        np.add.at(sums, rows, np.repeat(impacts[segments], sizes))
        self.postings_read += len(rows)

    def _most_to_come(self, unread: np.ndarray, impacts: np.ndarray) -> float:
        """What any row can still gain: it lies in at most one segment of each dimension."""
        best = np.zeros(self.matrix.shape[1])
        np.maximum.at(best, self._dimensions[unread], impacts[unread])
        return best.sum()


def top_inner_products(
    queries: DataFrame, vectors: DataFrame, k: int = 10, scale: int = 1024
) -> DataFrame:
    """Each query's ``k`` highest integer inner products with rows of another id; all of them if there are fewer.

    A component x counts as ``floor(scale * x)``. Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and
    ``score``; ties go to the smaller id. A row takes no part if its id or vector is null, if a component
    is null or not finite, or if its product with itself would overflow 64 bits. A repeated id counts
    once, with its least vector, and a shorter vector is padded with zeros.
    """

    def quantised(table: DataFrame) -> DataFrame:
        squared_length = F.aggregate(
            "vector",
            F.lit(0.0),
            lambda total, x: total + F.pow(F.abs(x) * scale + 1, 2),
        )
        usable = finite_vectors(table).filter(squared_length < MAX_SQUARED_LENGTH)
        return usable.select(
            "id", F.transform("vector", lambda x: F.floor(x * scale)).alias("vector")
        )

    return search_in_blocks(
        quantised(queries), quantised(vectors), ImpactIndex, k, "bigint"
    )
