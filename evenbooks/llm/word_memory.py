"""A compact cache of token ids by word, backed by a few flat buffers.

A dict needs two Python objects per word. These use several times more memory, and a reused
Spark worker retains much of that memory long after the dict is freed.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from evenbooks.llm.arrays import to_binary_array, from_binary_array, find_sorted_indices
from evenbooks.llm.words import word_hashes


class WordIdCache:
    """Maps words to token ids, both as bytes. Hash hits are verified bytewise, so collisions never give wrong ids."""

    def __init__(self):
        self._words = _ByteStringBuffer()
        self._ids = _ByteStringBuffer()
        # Sorted hashes, each paired with the insertion index of its word.
        self._hashes = np.zeros(0, np.uint64)
        self._numbers = np.zeros(0, np.int32)

    def __len__(self) -> int:
        return len(self._hashes)

    def recall(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids, or null on a cache miss."""
        positions = find_sorted_indices(self._hashes, word_hashes(words))
        indices = pa.array(self._numbers).take(pa.array(positions, mask=positions < 0))
        return self._ids.take(
            pc.if_else(pc.equal(self._words.take(indices), words), indices, None)
        )

    def add(self, words: pa.Array, ids: pa.Array) -> None:
        hashes = word_hashes(words)
        order = np.argsort(hashes)
        positions = np.searchsorted(self._hashes, hashes[order])
        self._numbers = np.insert(self._numbers, positions, len(self) + order)
        self._hashes = np.insert(self._hashes, positions, hashes[order])
        self._words.extend(words)
        self._ids.extend(ids)

    def keep_first(self, count: int) -> None:
        """Evict all but the ``count`` oldest entries."""
        keep_mask = self._numbers < count
        self._hashes, self._numbers = self._hashes[keep_mask], self._numbers[keep_mask]
        self._words.keep_first(count)
        self._ids.keep_first(count)


class _ByteStringBuffer:
    """A list of byte strings in one buffer that grows in place."""

    def __init__(self):
        self._data = bytearray()
        self._bounds = np.zeros(1, np.int64)

    def take(self, indices: pa.Array) -> pa.Array:
        return to_binary_array(np.frombuffer(self._data, np.uint8), self._bounds).take(
            indices
        )

    def extend(self, values: pa.Array) -> None:
        data, offsets = from_binary_array(values)
        self._bounds = np.append(self._bounds, len(self._data) + offsets[1:])
        self._data += data.tobytes()

    def keep_first(self, count: int) -> None:
        self._bounds = self._bounds[: count + 1]
        del self._data[self._bounds[-1] :]
