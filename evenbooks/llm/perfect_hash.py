"""Minimal perfect hashing using "hash and displace" (Belazzougui, Botelho and Dietzfelbinger, 2009).

Keys are hashed into buckets with an average size of two. Each bucket stores a *pilot*: a value that,
hashed with the bucket's keys, maps them all to free slots. A single-key bucket stores its slot directly,
encoded as a negative number. So n keys fill exactly n slots, and a lookup reads a single pilot.
"""

import numpy as np

from evenbooks.llm.arrays import GOLDEN_GAMMA, sizes_to_offsets, unique_counts, mix64

PILOT_TYPE = np.dtype("<i4")


def bucket_count(num_slots: int) -> int:
    return num_slots // 2 + 1


def get_bucket_index(keys: np.ndarray, num_slots: int) -> np.ndarray:
    return (mix64(keys + GOLDEN_GAMMA) % bucket_count(num_slots)).astype(np.int64)


def get_slot_index(keys: np.ndarray, pilots: np.ndarray, num_slots: int) -> np.ndarray:
    """Return each key's slot, given its bucket's pilot. A key outside the original set maps to another key's slot."""
    displaced = mix64(keys ^ mix64(pilots.astype(np.uint64) * GOLDEN_GAMMA)) % num_slots
    return np.where(pilots < 0, ~pilots, displaced.astype(np.int64))


def find_pilots(keys: np.ndarray) -> np.ndarray:
    """Compute the pilots for a set of distinct unsigned 64-bit keys. The result is independent of key order."""
    num_slots = len(keys)
    if len(unique_counts(keys)[0]) < num_slots:
        raise ValueError("a perfect hash needs distinct keys")
    buckets = get_bucket_index(keys, num_slots)
    sizes = np.bincount(buckets, minlength=bucket_count(num_slots))
    keys_by_bucket = keys[np.argsort(buckets)]
    offsets = sizes_to_offsets(sizes)
    pilots = np.zeros(len(sizes), PILOT_TYPE)
    is_occupied = np.zeros(num_slots, bool)
    # Place large buckets first, while most slots are free. The pilot search is vectorized over buckets of equal size.
    for size in range(sizes.max(), 1, -1):
        pending = np.flatnonzero(sizes == size)
        while len(pending):
            candidate_slots = get_slot_index(
                keys_by_bucket[offsets[pending, None] + np.arange(size)],
                pilots[pending, None],
                num_slots,
            )
            is_first_occurrence = np.zeros(candidate_slots.size, bool)
            is_first_occurrence[np.unique(candidate_slots, return_index=True)[1]] = True
            is_collision_free = (
                is_first_occurrence.reshape(candidate_slots.shape)
                & ~is_occupied[candidate_slots]
            ).all(axis=1)
            is_occupied[candidate_slots[is_collision_free]] = True
            pending = pending[~is_collision_free]
            pilots[pending] += 1
    pilots[sizes == 1] = ~np.flatnonzero(~is_occupied)
    return pilots
