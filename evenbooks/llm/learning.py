"""Shared classifier utilities: bounded training samples, sparse features and an optimizer."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenbooks.llm.arrays import unique_counts, parent_indices, find_sorted_indices
from evenbooks.llm.words import Words
from evenbooks.sources.scratch import broadcast_if_small

_PREFILTER_BITS = 18


def sample_by_hash(
    df: DataFrame, size: int, key: Sequence[str], stratum: str | None = None
) -> DataFrame:
    """Sample at most ``size`` rows with distinct keys by hash, so the result is independent of partitioning and retries.

    Duplicate keys are deduplicated by keeping the maximum row. With a ``stratum`` column, which must not
    be null, the sample is split about evenly across strata, and small strata are included in full.
    """
    if stratum:
        counted_df = df.join(
            broadcast_if_small(df.groupBy(stratum).agg(F.count("*").alias("_among"))),
            stratum,
        )
    else:
        counted_df = df.withColumn("_among", F.lit(df.count()))
    # _draw approximates a row's random rank within its stratum, so the filter keeps only a few times the sample size.
    ranked_df = counted_df.withColumn(
        "_draw", (F.xxhash64(*key) / 2.0**64 + 0.5) * F.col("_among")
    )
    lowest_ranks_df = (
        ranked_df.select("_draw")
        .filter(F.col("_draw") <= 4 * size)
        .distinct()
        .orderBy("_draw")
        .limit(size)
    )
    cutoff = lowest_ranks_df.agg(F.max("_draw")).first()[0]
    sample_df = ranked_df.filter(F.col("_draw") <= F.lit(cutoff))
    return (
        sample_df.groupBy("_draw")
        .agg(F.max(F.struct(*df.columns)).alias("row"))
        .select("row.*")
    )


class Presence(NamedTuple):
    """Binary sparse matrix in CSR format: ``columns`` holds each row's sorted indices and ``bounds`` the row offsets."""

    columns: np.ndarray
    bounds: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply by a dense vector or matrix that has one row per column of this matrix."""
        product = np.zeros((len(self.bounds) - 1, *weights.shape[1:]), weights.dtype)
        nonempty_rows = np.flatnonzero(np.diff(self.bounds))
        product[nonempty_rows] = np.add.reduceat(
            weights[self.columns], self.bounds[nonempty_rows]
        )
        return product

    def transposed(self, num_columns: int) -> "Presence":
        order = np.argsort(self.columns, kind="stable")
        return Presence(
            parent_indices(self.bounds)[order],
            np.searchsorted(self.columns[order], np.arange(num_columns + 1)),
        )

    def row(self, index: int) -> np.ndarray:
        return self.columns[self.bounds[index] : self.bounds[index + 1]]


class Vocabulary:
    """A model's known words and n-grams, indexed in hash order."""

    def __init__(self, hashes: np.ndarray):
        self.hashes, _ = unique_counts(hashes)
        self._sieve = np.zeros(1 << _PREFILTER_BITS, bool)
        self._sieve[self.hashes >> 64 - _PREFILTER_BITS] = True

    def __len__(self) -> int:
        return len(self.hashes)

    def presence(self, *terms: Words) -> Presence:
        """Build a binary document-term matrix of the known terms. All ``terms`` must come from the same texts."""
        num_columns, flat_indices = max(len(self), 1), []
        for hashes, offsets in terms:
            candidates = np.flatnonzero(
                self._sieve[(hashes >> 64 - _PREFILTER_BITS).view(np.int64)]
            )
            columns = find_sorted_indices(self.hashes, hashes[candidates])
            rows = parent_indices(np.searchsorted(candidates, offsets))
            flat_indices.append((rows * num_columns + columns)[columns >= 0])
        distinct, _ = unique_counts(np.concatenate(flat_indices))
        return Presence(
            distinct % num_columns,
            np.searchsorted(distinct, num_columns * np.arange(len(terms[0].bounds))),
        )


def minimize_adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    initial_params: np.ndarray,
    steps: int,
    rate: float,
    floor: np.ndarray | float = -np.inf,
) -> np.ndarray:
    """Minimize with full-batch Adam, clamping every parameter to its lower bound ``floor``."""
    params = initial_params
    first_moment = np.zeros_like(initial_params)
    second_moment = np.zeros_like(initial_params)
    for step in range(1, steps + 1):
        gradient = gradient_fn(params)
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        update = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-9)
        )
        params = np.maximum(params - rate * update, floor)
    return params
