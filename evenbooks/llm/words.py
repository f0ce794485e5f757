"""Tokenize batches of texts into 64-bit word hashes without allocating a Python object per word."""

import string
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from evenbooks.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    from_binary_array,
    mix64,
    concat_ranges,
)

_IS_NOT_SPACE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
_IS_ALPHANUMERIC = bytes(
    byte >= 128 or chr(byte) in string.ascii_letters + string.digits
    for byte in range(256)
)
_LOW_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)


class Words(NamedTuple):
    """Flat word or n-gram hashes for a batch of texts, with per-text offsets in ``bounds``."""

    hashes: np.ndarray
    bounds: np.ndarray

    def ngrams(self, n: int) -> "Words":
        """Return the hashes of all word n-grams, without crossing text boundaries."""
        sizes = np.maximum(np.diff(self.bounds) - n + 1, 0)
        rolling_hashes = self.hashes
        for shift in range(1, n):
            rolling_hashes = rolling_hashes[:-1] * GOLDEN_GAMMA + self.hashes[shift:]
        return Words(
            mix64(rolling_hashes[concat_ranges(self.bounds[:-1], sizes)]),
            sizes_to_offsets(sizes),
        )


class _WordSpans(NamedTuple):
    """Word spans in a lowercased byte buffer. ``eight_bytes_at[i]`` is the uint64 at byte offset ``i``."""

    eight_bytes_at: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    bounds: np.ndarray


def tokenize_on_whitespace(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace, lowercasing only A to Z."""
    data, offsets = from_binary_array(texts)
    lowered = data.tobytes().lower()
    return _hash_words(
        _find_spans(
            lowered, np.frombuffer(lowered.translate(_IS_NOT_SPACE), bool), offsets
        )
    )


def tokenize_words(texts: pa.Array) -> Words:
    """Split into lowercase words, dropping punctuation in ASCII, Latin-1 and U+2000 to U+203F (quotes and dashes)."""
    return _hash_words(_find_word_spans(texts))


def tokenize_with_prefixes(
    texts: pa.Array, prefix_lengths: Sequence[int]
) -> list[Words]:
    """Return the :func:`tokenize_words` output, then the word prefixes of each length.

    Lengths are in bytes and must be below 8. Words shorter than a length yield no prefix for it.
    """
    spans = _find_word_spans(texts)
    terms = [_hash_words(spans)]
    prefixes = spans.eight_bytes_at[spans.starts]
    for length in prefix_lengths:
        eligible = np.flatnonzero(spans.sizes >= length)
        terms.append(
            Words(
                mix64(prefixes[eligible] & _LOW_BYTE_MASKS[length]),
                np.searchsorted(eligible, spans.bounds),
            )
        )
    return terms


def word_hashes(words: pa.Array) -> np.ndarray:
    """Hash the raw bytes of already tokenized words, without normalization. Words must be non-empty."""
    data, offsets = from_binary_array(words)
    return _hash_words(
        _WordSpans(
            _sliding_uint64_view(data.tobytes()),
            offsets[:-1],
            np.diff(offsets),
            offsets,
        )
    ).hashes


def _find_word_spans(texts: pa.Array) -> _WordSpans:
    data, offsets = from_binary_array(pc.utf8_lower(texts))
    lowered = data.tobytes()
    in_word = np.frombuffer(lowered.translate(_IS_ALPHANUMERIC), bool).copy()
    latin1_starts = np.flatnonzero(data == 0xC2)
    three_byte_starts = np.flatnonzero(data == 0xE2)
    in_word[latin1_starts[:, None] + np.arange(2)] = False
    in_word[
        three_byte_starts[data[three_byte_starts + 1] == 0x80, None] + np.arange(3)
    ] = False
    return _find_spans(lowered, in_word, offsets)


def _find_spans(
    data: bytes, in_word: np.ndarray, text_offsets: np.ndarray
) -> _WordSpans:
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    return _WordSpans(
        _sliding_uint64_view(data),
        starts,
        ends - starts,
        np.searchsorted(starts, text_offsets),
    )


def _sliding_uint64_view(data: bytes) -> np.ndarray:
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))


def _hash_words(spans: _WordSpans) -> Words:
    """Hash words of any length, eight bytes at a time."""
    uint64_view, starts, sizes, offsets = spans
    hashes = mix64(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)])
    long_words = np.flatnonzero(sizes > 8)
    extra_chunks = (sizes[long_words] - 1) // 8
    word_idx = np.repeat(long_words, extra_chunks)
    chunk_offsets = 8 * concat_ranges(np.ones_like(extra_chunks), extra_chunks)
    chunks = (
        uint64_view[starts[word_idx] + chunk_offsets]
        & _LOW_BYTE_MASKS[np.minimum(sizes[word_idx] - chunk_offsets, 8)]
    )
    hashes[long_words] += np.add.reduceat(
        mix64(mix64(chunks) + chunk_offsets.view(np.uint64) * GOLDEN_GAMMA),
        sizes_to_offsets(extra_chunks)[:-1],
    )
    return Words(mix64(hashes + sizes.view(np.uint64) * GOLDEN_GAMMA), offsets)
