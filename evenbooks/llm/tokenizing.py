"""Encode text with a ``tokenizers`` file, caching token ids so each distinct word is encoded only once.

A byte-level tokenizer never merges across the matches of its pre-tokenizer regex. Texts are split at
guaranteed match boundaries and the token ids of the resulting words are cached, which is several times
faster than encoding whole texts and gives the same ids. Other tokenizers fall back to whole texts.
"""

import json
import os
import string
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from evenbooks.llm.arrays import to_binary_array, sizes_to_offsets, from_binary_array
from evenbooks.llm.tasks import WorkerSingleton
from evenbooks.llm.word_memory import WordIdCache

# Token ids in a binary column are little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")
MAX_REMEMBERED_WORDS = 500_000
MAX_CACHED_WORD_BYTES = 48

# Whitespace ends a match after any non-whitespace character (_SOLID); punctuation ends one after a
# letter or digit (_LETTER).
_SOLID, _LETTER = 1, 2
_SPLIT_REQUIREMENTS = bytes(
    (
        _SOLID
        if chr(byte) in " \t\n\r"
        else _LETTER if chr(byte) in string.punctuation else 0
    )
    for byte in range(256)
)


def resolve_vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class DocumentTokenizer:
    """Tokenizer for Spark tasks. Its file is read on the driver and broadcast, so executors need no local copy.

    The only special token added is ``end_id``. Special token strings in the input are encoded as plain text.
    """

    def __init__(self, spark: SparkSession, path: str, end_id: int):
        tokenizer_json = Path(path).read_bytes()
        self.end_id = end_id
        self.largest_id = max(
            end_id, *Tokenizer.from_buffer(tokenizer_json).get_vocab().values()
        )
        self._encoder = WorkerSingleton(spark, tokenizer_json, CachingWordEncoder)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode a batch of texts, appending ``end_id`` to each. Return flat token ids and per-text offsets."""
        ids, offsets = self._encoder.get().encode(texts)
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )


class CachingWordEncoder:
    """Per-worker tokenizer with a cache of token ids by word."""

    def __init__(self, tokenizer_json: bytes):
        # Spark already runs one task per core, so extra threads would oversubscribe the CPU.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._can_cut = _is_plain_byte_level(json.loads(tokenizer_json))
        self._kind_by_ending = _build_char_class_table()
        self._known = WordIdCache()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode a batch of texts. Return flat token ids and per-text offsets."""
        if not self._can_cut:
            return from_binary_array(
                self._through_library(texts.to_pylist()), TOKEN_ID_DTYPE
            )
        data, text_offsets = from_binary_array(texts)
        splits = self._safe_cuts(data, text_offsets)
        words = to_binary_array(data, splits).dictionary_encode()
        ids, word_offsets = from_binary_array(
            self._ids_of(words.dictionary).take(words.indices), TOKEN_ID_DTYPE
        )
        return ids, word_offsets[np.searchsorted(splits, text_offsets)]

    def _safe_cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        required_class = np.frombuffer(
            data.tobytes().translate(_SPLIT_REQUIREMENTS), np.uint8
        )
        positions = np.flatnonzero(required_class > 0)
        preceding_bytes = (
            data.take(positions - 2, mode="clip").astype(np.intp) << 8
            | data[positions - 1]
        )
        is_split = np.zeros(len(data) + 1, bool)
        is_split[positions] = (
            self._kind_by_ending[preceding_bytes] >= required_class[positions]
        )
        is_split[text_offsets] = True
        return np.flatnonzero(is_split)

    def _ids_of(self, words: pa.Array) -> pa.Array:
        if len(self._known) > MAX_REMEMBERED_WORDS:
            # Evict the newest entries: words seen first are the most likely to be frequent.
            self._known.keep_first(MAX_REMEMBERED_WORDS * 3 // 4)
        cached_ids = self._known.recall(words)
        is_miss = cached_ids.is_null()
        uncached_words = words.filter(is_miss)
        ids = self._through_library(uncached_words.cast(pa.large_string()).to_pylist())
        is_cacheable = pc.less_equal(
            pc.binary_length(uncached_words), MAX_CACHED_WORD_BYTES
        )
        self._known.add(uncached_words.filter(is_cacheable), ids.filter(is_cacheable))
        return pc.replace_with_mask(cached_ids, is_miss, ids)

    def _through_library(self, texts: list[str]) -> pa.Array:
        ids, sizes = [], []
        for start in range(0, len(texts), 256):
            for encoding in self._tokenizer.encode_batch_fast(
                texts[start : start + 256], add_special_tokens=False
            ):
                ids += encoding.ids
                sizes.append(len(encoding))
        return to_binary_array(np.array(ids, TOKEN_ID_DTYPE), sizes_to_offsets(sizes))


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and not config["model"].get("dropout")
        and all(token["special"] for token in config.get("added_tokens", []))
    )


def _build_char_class_table() -> np.ndarray:
    """Map the two bytes before a position to the class of the character ending there; 0 if it may be whitespace."""
    char_classes = np.full((256, 256), _SOLID, np.uint8)
    # U+3000 is the last whitespace character, and U+180E was whitespace in older versions of Unicode.
    for character in map(chr, range(0x3001)):
        *leading_bytes, last_byte = character.encode()
        suffix = (leading_bytes[-1] if leading_bytes else slice(None), last_byte)
        if character.isspace() or character == "\u180e":
            char_classes[suffix] = 0
        elif len(leading_bytes) < 2 and (
            character.isalpha() or character in string.digits
        ):
            char_classes[suffix] = _LETTER
    return char_classes.ravel()
