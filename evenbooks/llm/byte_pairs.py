"""Byte-level BPE encoding and decoding with tiktoken and a local rank file."""

import base64
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from evenbooks.llm.arrays import to_list_array, sizes_to_offsets
from evenbooks.llm.tasks import (
    Batches,
    Columns,
    WorkerSingleton,
    select_id_and_text,
    map_batches,
    map_texts,
)

# The pre-tokenization pattern that the rank files were trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CHUNK_CHARACTERS = 16_384

# A SPLIT_PATTERN match always ends before whitespace and between a letter and punctuation, and uses no lookbehind.
# Letters above U+9FA5 are excluded, because Unicode versions may classify them differently.
_SAFE_SPLIT_PATTERN = regex.compile(
    r"(?<=\S)\s|(?<=[\p{L}\p{N}])(?<=[\x00-\u9fa5])[,.;:!?，。、]"
)
# tiktoken's regex engine overflows its stack on about a million consecutive whitespace characters.
_LONG_WHITESPACE_PATTERN = regex.compile(r"(?<!\s)\s{4096,}(?!\S)")


def split_into_chunks(text: str, chunk_size: int) -> Iterator[str]:
    """Split a text at the first safe boundary after every ``chunk_size`` characters. Spans without one stay whole."""
    start = 0
    while boundary := _SAFE_SPLIT_PATTERN.search(text, start + chunk_size):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


class TiktokenCodec:
    """A per-worker tiktoken encoding, without special tokens."""

    def __init__(self, rank_file: bytes):
        fields = rank_file.split()
        ranks = dict(zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2])))
        self._encoding = tiktoken.Encoding(
            "local", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        whitespace_bytes = set(
            "".join(regex.findall(r"\s", "".join(map(chr, range(0x3001))))).encode()
        )
        whitespace_ranks = {
            token: rank
            for token, rank in ranks.items()
            if whitespace_bytes.issuperset(token)
        }
        self._one_blank = tiktoken.Encoding(
            "blank",
            pat_str=r"(?s).+",
            mergeable_ranks=whitespace_ranks,
            special_tokens={},
        )

    def encode(
        self, texts: pa.Array, chunk_characters: int = CHUNK_CHARACTERS
    ) -> pa.Array:
        """Encode each text as a list of token ids."""
        encoded = [
            np.concatenate(list(self._id_runs(text, chunk_characters)))
            for text in texts.to_pylist()
        ]
        return to_list_array(
            np.concatenate(encoded).astype(np.int32),
            sizes_to_offsets(list(map(len, encoded))),
        )

    def _id_runs(self, text: str, chunk_characters: int) -> Iterator[np.ndarray]:
        for chunk in split_into_chunks(text, chunk_characters):
            start = 0
            for whitespace in (
                _LONG_WHITESPACE_PATTERN.finditer(chunk)
                if len(chunk) > 2 * chunk_characters
                else ()
            ):
                yield self._encoding.encode_to_numpy(
                    chunk[start : whitespace.start()], disallowed_special=()
                )
                yield self._one_blank.encode_to_numpy(
                    whitespace[0], disallowed_special=()
                )
                start = whitespace.end()
            yield self._encoding.encode_to_numpy(chunk[start:], disallowed_special=())

    def decode(self, id_lists: pa.Array) -> list[bytes | None]:
        """Decode each list of token ids to bytes, or None if the list is null or contains a null or unknown id."""
        return [self._decode(ids.values) if ids.is_valid else None for ids in id_lists]

    def _decode(self, ids: pa.Array) -> bytes | None:
        try:
            return (
                None
                if ids.null_count
                else self._encoding.decode_bytes(ids.to_numpy().tolist())
            )
        except (KeyError, OverflowError):
            return None


class BytePairCodec:
    """Encodes and decodes DataFrames. The rank file is read on the driver and broadcast, so executors need no copy.

    Each input row produces one output row, even if its id is null or duplicated.
    """

    def __init__(self, spark: SparkSession, rank_path: str):
        self._codec = WorkerSingleton(
            spark, Path(rank_path).read_bytes(), TiktokenCodec
        )

    def encode(self, docs: DataFrame, with_decoded: bool = False) -> DataFrame:
        """Return ``doc_id`` and the ``token_ids`` of its full text. Null or empty text yields an empty list.

        ``with_decoded`` adds the ``decoded`` column of :meth:`decode` in the same pass, to verify a round trip.
        """

        def encode_batch(batch: pa.RecordBatch) -> Columns:
            codec = self._codec.get()
            ids = codec.encode(batch["text"])
            return (
                [batch["doc_id"], ids, codec.decode(ids)]
                if with_decoded
                else [batch["doc_id"], ids]
            )

        schema = "doc_id bigint, token_ids array<int>" + (
            ", decoded binary" if with_decoded else ""
        )
        return map_texts(select_id_and_text(docs), encode_batch, schema)

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Return ``doc_id`` and the ``decoded`` bytes of its ``token_ids``; null if any token id is null or unknown.

        The output is raw bytes, because a slice of a document's token ids may start or end mid-character.
        """

        def decode_batches(batches: Batches) -> Iterator[Columns]:
            return (
                [batch["doc_id"], self._codec.get().decode(batch["token_ids"])]
                for batch in batches
            )

        return map_batches(
            encoded_df.select("doc_id", "token_ids"),
            decode_batches,
            "doc_id bigint, decoded binary",
        )
