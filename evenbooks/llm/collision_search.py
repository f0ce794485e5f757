"""Approximate cosine neighbours by collision counting with query-aware hashing (Huang et al., VLDB 2015).

Unit vectors are projected on random lines, and each line is a sorted array. A row *collides*
with a query on a line if it lies in a window around the query's own projection. Virtual rehashing
widens all windows step by step instead of building tables for each radius. A row that collides
on enough lines is verified, and the search ends when k verified rows lie within the radius.
"""

import math
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenbooks.llm.arrays import ranges
from evenbooks.llm.vector_blocks import best_of, finite_vectors, search_in_blocks

# Half a window's width, in radii.
WINDOW = 1.6
FIRST_RADIUS = 0.25
WIDENING = 2.0
# Opposite unit vectors are this far apart.
LARGEST_DISTANCE = 2.0
# Counting an entry that came into a window costs about as much as testing so many ranks.
RANK_TESTS_PER_ENTRY = 12
LINES_PER_STEP = 16

_WINDOW_ENDS = np.array([[-WINDOW], [WINDOW]])


def collision_threshold(lines: int, miss: float) -> int:
    """The most collisions to ask for, if a row at the radius may fall short of them with probability ``miss``."""
    chance = math.erf(WINDOW / math.sqrt(2))
    exactly = [
        math.comb(lines, hits) * chance**hits * (1 - chance) ** (lines - hits)
        for hits in range(lines + 1)
    ]
    return int(np.searchsorted(np.cumsum(exactly), miss, side="right"))


def _rescaled(vectors: np.ndarray) -> np.ndarray:
    """Vectors times a power of two, which changes no cosine but keeps squares from overflowing."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=-1, keepdims=True))[1])


def _lengths(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=-1))


def _random_lines(lines: int, dimensions: int, seed: int) -> np.ndarray:
    """Gaussian directions, at right angles in groups, so that collision counts scatter less (Yu et al., 2016)."""
    drawn = np.random.default_rng(seed).standard_normal((lines, dimensions))
    frames = [
        np.linalg.qr(drawn[start : start + dimensions].T).Q.T
        for start in range(0, lines, dimensions)
    ]
    return np.vstack(frames) * _lengths(drawn)[:, None]


class CollisionIndex:
    """Sorted projections of every row of a matrix without zero rows."""

    def __init__(self, matrix: np.ndarray, lines: int, miss: float, seed: int):
        self.rows_verified = 0
        self._matrix = _rescaled(matrix)
        self._lengths = _lengths(self._matrix)
        self._threshold = collision_threshold(lines, miss)
        self._directions = _random_lines(lines, matrix.shape[1], seed)
        # The lines are laid end to end, further apart than any window reaches, so one search serves them all.
        self._origins = (
            np.arange(lines)
            * 2
            * (_lengths(self._directions).max() + WINDOW * LARGEST_DISTANCE)
        )
        projected = (
            self._directions @ (self._matrix / self._lengths[:, None]).T
            + self._origins[:, None]
        )
        order = np.argsort(projected, axis=1)
        self._rows = order.ravel()
        self._positions = np.take_along_axis(projected, order, axis=1).ravel()
        self._ranks = np.empty(order.shape, np.min_scalar_type(len(matrix)))
        np.put_along_axis(self._ranks, order, np.arange(len(matrix)), axis=1)

    def search(
        self, query: np.ndarray, k: int, skip: int
    ) -> tuple[np.ndarray, np.ndarray]:
        query = _rescaled(query)
        centres = self._directions @ (query / _lengths(query)) + self._origins
        window = np.tile(np.searchsorted(self._positions, centres), (2, 1))
        collisions = np.zeros(len(self._matrix), np.min_scalar_type(len(centres)))
        is_open = np.arange(len(self._matrix)) != skip
        rows = np.zeros(0, np.int64)
        scores = np.zeros(0)
        radius = FIRST_RADIUS
        while True:
            earlier = window
            window = np.searchsorted(self._positions, centres + _WINDOW_ENDS * radius)
            self._count_collisions(collisions, earlier, window)
            fresh = np.flatnonzero(
                is_open
                & ((collisions >= self._threshold) | (radius >= LARGEST_DISTANCE))
            )
            is_open[fresh] = False
            rows, scores = best_of(
                np.append(rows, fresh),
                np.append(scores, self._cosines(fresh, query)),
                k,
            )
            reach = (
                math.sqrt(2 - 2 * np.clip(scores[-1], -1, 1))
                if len(rows) == k
                else LARGEST_DISTANCE
            )
            if reach <= radius:
                return rows, scores
            radius = min(radius * WIDENING if radius < 1 else radius + 0.1, reach)

    def _count_collisions(
        self, collisions: np.ndarray, earlier: np.ndarray, window: np.ndarray
    ) -> None:
        """Bring the counts up to the widened windows: from the entries that came in, or if they are many from ranks."""
        starts = np.append(window[0], earlier[1])
        ends = np.append(earlier[0], window[1])
        if (ends - starts).sum() * RANK_TESTS_PER_ENTRY < self._ranks.size:
            np.add.at(
                collisions,
                self._rows[ranges(starts, ends - starts)],
                collisions.dtype.type(1),
            )
            return
        first, end = (window - len(collisions) * np.arange(len(self._ranks))).astype(
            self._ranks.dtype
        )[:, :, None]
        collisions[:] = 0
        for start in range(0, len(self._ranks), LINES_PER_STEP):
            lines = slice(start, start + LINES_PER_STEP)
            # The subtraction is unsigned, so a rank before the window wraps around to beyond it.
            is_inside = self._ranks[lines] - first[lines] < end[lines] - first[lines]
            collisions += is_inside.view(np.uint8).sum(axis=0, dtype=np.uint8)

    def _cosines(self, rows: np.ndarray, query: np.ndarray) -> np.ndarray:
        """Summed row by row and not by a matrix product, so that equal vectors tie exactly."""
        self.rows_verified += len(rows)
        return (self._matrix[rows] * query).sum(axis=1) / (
            self._lengths[rows] * _lengths(query)
        )


def nearest_by_cosine(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 5,
    lines: int = 128,
    miss: float = 0.02,
    seed: int = 0,
) -> DataFrame:
    """Each query's ``k`` nearest rows of another id that the index finds; all of them if there are fewer.

    Every row is indexed, and a true neighbour is overlooked with a probability of at most about
    ``miss``. More ``lines`` mean fewer rows to verify. Returns ``query_id``, ``rank`` (from 1), ``vec_id``
    and ``score``, the exact cosine; ties go to the smaller id. A row takes no part if its id is null, or
    its vector is null, zero or has a component that is null or not finite. A repeated id counts once,
    with its least vector, and a shorter vector is padded with zeros.
    """

    def usable(table: DataFrame) -> DataFrame:
        return finite_vectors(table).filter(F.exists("vector", lambda x: x != 0))

    build = partial(CollisionIndex, lines=lines, miss=miss, seed=seed)
    return search_in_blocks(usable(queries), usable(vectors), build, k, "double")
