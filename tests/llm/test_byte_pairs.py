import base64
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from evenbooks.llm.byte_pairs import SPLIT_PATTERN, BytePairCodec, TiktokenCodec
from evenbooks.llm.queries import RANK_FILE, byte_pair_round_trip
from evenbooks.llm.tokenizing import resolve_vocabulary_path
from evenbooks.session import create_local_df
from tests.llm.corpus import EDGE_CASE_TEXTS, EDGE_CASE_CHARS, documents, prose
from tests.support.compare import assert_same_rows, rows


@pytest.fixture(scope="module")
def whole_ids():
    lines = map(
        bytes.split, Path(resolve_vocabulary_path(RANK_FILE)).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "whole", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def codec():
    return TiktokenCodec(Path(resolve_vocabulary_path(RANK_FILE)).read_bytes())


@settings(max_examples=500, deadline=None)
@given(text=st.text(EDGE_CASE_CHARS, max_size=40) | st.text(), size=st.integers(1, 8))
def test_chunking_at_safe_boundaries_preserves_token_ids(codec, whole_ids, text, size):
    assert codec.encode(pa.array([text]), size).to_pylist() == [whole_ids(text)]


@pytest.mark.parametrize("ending", ["", "b", " b"])
def test_long_whitespace_runs_are_encoded_as_one_match(codec, whole_ids, ending):
    text = "a" + "\n\n\n \xa0" * 10_000 + ending
    assert codec.encode(pa.array([text])).to_pylist() == [whole_ids(text)]
    text_over_tiktoken_limit = "a" + " " * 1_200_000 + ending
    assert codec.decode(codec.encode(pa.array([text_over_tiktoken_limit]))) == [
        text_over_tiktoken_limit.encode()
    ]


def test_edge_case_rows_round_trip(spark, whole_ids):
    input_rows = [
        *enumerate([*EDGE_CASE_TEXTS, prose(0, 250_000)]),
        (None, "twice"),
        (None, "twice"),
    ]
    spark_codec = BytePairCodec(spark, resolve_vocabulary_path(RANK_FILE))
    encoded = spark_codec.encode(documents(spark, input_rows))
    assert rows(encoded) == [
        (doc_id, whole_ids(text or "")) for doc_id, text in input_rows
    ]
    assert_same_rows(
        spark_codec.decode(encoded),
        [(doc_id, (text or "").encode()) for doc_id, text in input_rows],
    )
    assert not rows(spark_codec.encode(documents(spark, []), with_decoded=True))


def test_decode_returns_raw_bytes_or_null(spark, whole_ids):
    id_lists = [whole_ids("😀")[:1], None, [None], [-1], [999_999]]
    encoded = create_local_df(
        spark, enumerate(id_lists), "doc_id bigint, token_ids array<int>"
    )
    decoded = [
        row.decoded
        for row in rows(
            BytePairCodec(spark, resolve_vocabulary_path(RANK_FILE)).decode(encoded)
        )
    ]
    assert decoded == ["😀".encode()[:3], None, None, None, None]


def test_corpus_round_trips(spark, data_dirs, small_documents, whole_ids):
    def build_expected_row(doc):
        ids = whole_ids(doc.text)
        digests = (
            sha256(text.encode()).hexdigest()
            for text in (" ".join(map(str, ids)), doc.text)
        )
        return doc.doc_id, len(ids), *digests

    assert_same_rows(
        byte_pair_round_trip(spark, data_dirs["small"]),
        list(map(build_expected_row, small_documents)),
    )
