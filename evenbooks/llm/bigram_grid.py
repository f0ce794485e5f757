"""Corpus bigrams as a sparse context-by-word matrix, partitioned into tiles.

Words are hash-partitioned into *stripes*, and a tile holds the bigrams for one pair of context and word
stripes. This limits skew, as even the most frequent word's bigrams are spread over a full row and column of
tiles, and a tile needs statistics for only two stripes. The grid grows with the corpus; the tile size does not.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenbooks.llm.arrays import (
    unique_counts,
    factorize,
    parent_indices,
    find_sorted_indices,
)
from evenbooks.llm.tasks import Columns, map_texts
from evenbooks.llm.words import tokenize_on_whitespace

# Marks the end of a text when used as a word, and its start when used as a context.
BOUNDARY_TOKEN = 0
TEXT_BYTES_PER_TILE = 24 << 20
TEXT_BYTES_PER_BLOCK = 5 << 20
MIN_STRIPES = 3
# Frequent words are dictionary-encoded and the rest keep their hashes. This saves space without affecting results.
MAX_CODED_WORDS = 1 << 18
CODE_SAMPLE_BYTES = 48 << 20


class Bigrams(NamedTuple):
    """Distinct bigrams with their tile and text indices. Frequent ``contexts`` and ``words`` are dictionary-encoded."""

    tiles: np.ndarray
    texts: np.ndarray
    contexts: np.ndarray
    words: np.ndarray
    counts: np.ndarray


@dataclass(frozen=True)
class BigramGrid:
    """The tile layout. ``coded`` holds frequent word hashes by descending frequency; a word's code is its index."""

    stripes: int
    coded: np.ndarray

    @classmethod
    def for_corpus(cls, docs: DataFrame) -> "BigramGrid":
        text_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 1

        def count_words(batch: pa.RecordBatch) -> Columns:
            words, counts = unique_counts(tokenize_on_whitespace(batch["text"]).hashes)
            return [words.view(np.int64), counts]

        sampled_docs = docs.filter(
            F.xxhash64("doc_id") / 2.0**64 + 0.5 <= CODE_SAMPLE_BYTES / text_bytes
        )
        partial_counts = map_texts(
            sampled_docs, count_words, "word bigint, count bigint", TEXT_BYTES_PER_BLOCK
        )
        word_counts = (
            partial_counts.groupBy("word")
            .agg(F.sum("count").alias("count"))
            .filter("count > 1")
        )
        top_words = (
            word_counts.orderBy(F.desc("count"), "word")
            .limit(MAX_CODED_WORDS)
            .toArrow()["word"]
            .to_numpy()
        )
        num_stripes = max(
            MIN_STRIPES, math.ceil(math.sqrt(text_bytes / TEXT_BYTES_PER_TILE))
        )
        return cls(num_stripes, np.insert(top_words.view(np.uint64), 0, BOUNDARY_TOKEN))

    @property
    def tiles(self) -> int:
        return self.stripes**2

    def stripes_of(self, tile: int) -> tuple[int, int]:
        """Return a tile's context stripe and word stripe."""
        return divmod(tile, self.stripes)

    def count(self, texts: pa.Array, per_text: bool) -> Bigrams:
        """Count the bigrams in a batch of texts, either per text or across the whole batch."""
        hashes, offsets = tokenize_on_whitespace(texts)
        hashes, word_ids = factorize(np.insert(hashes, offsets[1:], BOUNDARY_TOKEN))
        vocab_size = len(hashes)
        keys = np.roll(word_ids, 1) * vocab_size + word_ids
        if per_text:
            keys += parent_indices(offsets + np.arange(len(offsets))) * vocab_size**2
        keys, counts = unique_counts(keys)
        keys, word_ids = np.divmod(keys, vocab_size)
        text_indices, context_ids = np.divmod(keys, vocab_size)
        stripes = (hashes % self.stripes).astype(np.int32)
        codes = np.flatnonzero(
            (vocab_indices := find_sorted_indices(hashes, self.coded)) >= 0
        )
        hashes[vocab_indices[codes]] = codes
        tiles = stripes[context_ids] * self.stripes + stripes[word_ids]
        return Bigrams(
            tiles,
            text_indices,
            hashes[context_ids],
            hashes[word_ids],
            counts.astype(np.int32),
        )

    def decode(self, words: np.ndarray) -> np.ndarray:
        """Convert dictionary codes back to word hashes. Values that are already hashes are unchanged."""
        return np.where(
            words < len(self.coded),
            self.coded.take(words.view(np.int64), mode="clip"),
            words,
        )
