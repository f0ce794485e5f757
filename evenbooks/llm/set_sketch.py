"""SetSketch (Ertl, VLDB 2021): a sketch that supports HyperLogLog-style merging and MinHash-style LSH banding.

Each element generates ascending, exponentially spaced points and assigns them to random registers.
A register stores only the truncated logarithm of its minimum point. Two sets have equal values in
a register with a probability slightly above their Jaccard similarity.
"""

import numpy as np

from evenbooks.llm.arrays import GOLDEN_GAMMA, mix64, parent_indices

REGISTER_DTYPE = np.dtype("<u2")
# With this base and rate, 16-bit registers support sets of 1 to 10^18 elements.
BASE = 1.001
RATE = 20.0
LIKELIHOOD_GRID = np.linspace(0, 1, 65)


def sketch_sets(
    elements: np.ndarray, offsets: np.ndarray, num_registers: int
) -> np.ndarray:
    """Return one row of registers per set of 64-bit hashes. An empty set yields all zeros.

    Sampling stops for an element once its points exceed every register's minimum, so a large set
    costs about one point per element.
    """
    minima = np.full((len(offsets) - 1, num_registers), np.inf)
    set_idx = parent_indices(offsets)
    last_point = np.zeros(len(elements))
    num_draws = 0
    while len(elements):
        draw_ids = np.arange(
            num_draws + 1, num_draws + 2 + num_draws // 3, dtype=np.uint64
        )
        bits = mix64(elements + (draw_ids * GOLDEN_GAMMA)[:, None])
        points = -np.log(((bits >> 24).view(np.int64) + 0.5) * 2.0**-40)
        for row in points:
            row += last_point
            last_point = row
        register_idx = (bits & 0xFFFFFF).view(np.int64) * num_registers >> 24
        np.minimum.at(
            minima.reshape(-1),
            (set_idx * num_registers + register_idx).ravel(),
            points.ravel(),
        )
        active = np.flatnonzero(last_point < minima.max(axis=1)[set_idx])
        elements = elements[active]
        set_idx = set_idx[active]
        last_point = last_point[active]
        num_draws = num_draws + len(draw_ids)
    levels = np.floor(1 - np.log(minima / (RATE * num_registers)) / np.log(BASE))
    return levels.clip(0, np.iinfo(REGISTER_DTYPE).max).astype(REGISTER_DTYPE)


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the sketch of the union of two sketched sets."""
    return np.maximum(left, right)


class JaccardEstimator:
    """Maximum likelihood estimator of the Jaccard similarity between one set and each of several others.

    The likelihood uses the number of registers in which each sketch is greater, along with the exact
    set sizes. This is more informative than the fraction of equal registers alone.
    """

    def __init__(
        self,
        sketch: np.ndarray,
        size: int,
        other_sketches: np.ndarray,
        other_sizes: np.ndarray,
    ):
        self._greater = np.count_nonzero(sketch > other_sketches, axis=1)
        self._less = np.count_nonzero(sketch < other_sketches, axis=1)
        self._equal = len(sketch) - self._greater - self._less
        self._share = size / (size + other_sizes)
        self._highest = np.minimum(size, other_sizes) / np.maximum(size, other_sizes)

    def log_likelihood(self, similarity: np.ndarray | float) -> np.ndarray:
        def prob_greater(
            fraction: np.ndarray, other_fraction: np.ndarray
        ) -> np.ndarray:
            return -np.log1p(
                -np.maximum(fraction - other_fraction * similarity, 1e-12)
                * (BASE - 1)
                / BASE
            ) / np.log(BASE)

        p_greater = prob_greater(self._share, 1 - self._share)
        p_less = prob_greater(1 - self._share, self._share)
        p_equal = np.maximum(1 - p_greater - p_less, 1e-12)
        return (
            self._greater * np.log(p_greater)
            + self._less * np.log(p_less)
            + self._equal * np.log(p_equal)
        )

    def similarity(self) -> np.ndarray:
        """Return the maximum likelihood similarity within the range that the two set sizes allow."""
        best_idx = self.log_likelihood(LIKELIHOOD_GRID[:, None] * self._highest).argmax(
            axis=0
        )
        return LIKELIHOOD_GRID[best_idx] * self._highest

    def may_reach(self, threshold: float, max_log_ratio: float = 14.0) -> np.ndarray:
        """Return False where a likelihood ratio test rules out ``threshold``. The default false negative rate is about 1e-7."""
        estimate = self.similarity()
        is_plausible = (
            self.log_likelihood(estimate) - self.log_likelihood(threshold)
            <= max_log_ratio
        )
        return (self._highest >= threshold - 1e-12) & (
            (estimate >= threshold) | is_plausible
        )
