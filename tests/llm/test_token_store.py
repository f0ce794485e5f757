import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from evenbooks.llm.perfect_hash import get_bucket_index, find_pilots, get_slot_index
from evenbooks.llm.queries import TOKENIZER_FILE, stored_token_ids
from evenbooks.llm.token_store import TokenStore, write_token_store
from evenbooks.llm.tokenizing import (
    DocumentTokenizer,
    CachingWordEncoder,
    resolve_vocabulary_path,
)
from evenbooks.session import create_local_df
from tests.llm.corpus import EDGE_CASE_TEXTS, EDGE_CASE_CHARS, documents, prose
from tests.support.compare import rows


@pytest.fixture(scope="module")
def encoder():
    return CachingWordEncoder(
        Path(resolve_vocabulary_path(TOKENIZER_FILE)).read_bytes()
    )


@settings(max_examples=500, deadline=None)
@given(
    texts=st.lists(
        st.text(EDGE_CASE_CHARS, max_size=30) | st.text(max_size=10),
        min_size=1,
        max_size=5,
    )
)
def test_per_word_encoding_matches_reference_tokenizer(encoder, library_ids, texts):
    ids, offsets = encoder.encode(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
        library_ids(text)[:-1] for text in texts
    ]


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    path = resolve_vocabulary_path("word_bpe_49k.json")
    text = "It's A  different\nKind."
    ids, _ = CachingWordEncoder(Path(path).read_bytes()).encode(pa.array([text]))
    assert (
        ids.tolist()
        == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    )


@pytest.mark.parametrize("size", [1, 2, 3, 10, 100_000])
def test_hash_is_minimal_and_perfect(size):
    keys = np.arange(size, dtype=np.uint64) << 20
    assert sorted(
        get_slot_index(keys, find_pilots(keys)[get_bucket_index(keys, size)], size)
    ) == list(range(size))


def test_store_round_trips_documents_and_ignores_unknown_keys(
    spark, tokenizer, library_ids, tmp_path
):
    texts = {
        (7 * n - 20, 0): text
        for n, text in enumerate([*EDGE_CASE_TEXTS, *(prose(n, 30) for n in range(60))])
    }
    texts |= {
        (2**63 - 1, 0): prose(0, 250_000),
        (5, 0): "same",
        (5, 1): "same",
        (5, 2): "zzz",
    }
    docs = documents(
        spark,
        [(None, "no key"), *((key[0], text) for key, text in reversed(texts.items()))],
    )
    store_dir = tmp_path / "a store"
    write_token_store(docs, str(store_dir), tokenizer, keys_per_index_part=6)
    store = TokenStore.open(str(store_dir))
    expected = {key: library_ids(texts[key]) for key in sorted(texts)}

    payload = b"".join(path.read_bytes() for path in sorted(store_dir.glob("*.ids")))
    assert np.frombuffer(payload, "<u2").tolist() == sum(expected.values(), [])
    assert {key: store.get(*key).tolist() for key in expected} == expected
    assert all(store.get(doc_id) is None for doc_id in range(1_000, 1_200))

    keys_df = store.keys(spark).union(
        create_local_df(
            spark, [(4, 0), (5, 3), (None, 0)], "doc_id bigint, copy bigint"
        )
    )
    fetched = sorted(rows(store.fetch(keys_df)))
    assert {
        row[:2]: np.frombuffer(row.token_ids, "<u4").tolist() for row in fetched
    } == expected
    assert [row.start + row.n_tokens for row in fetched] == list(
        accumulate(map(len, expected.values()))
    )
    with pytest.raises(FileExistsError):
        write_token_store(docs, str(store_dir), tokenizer)


def test_large_ids_are_stored_in_32_bits(spark, tmp_path):
    large_id_tokenizer = DocumentTokenizer(
        spark, resolve_vocabulary_path(TOKENIZER_FILE), end_id=70_000
    )
    assert write_token_store(
        documents(spark, [(1, None)]), str(tmp_path), large_id_tokenizer
    ).get(1).tolist() == [70_000]


def test_handles_empty_store(spark, tokenizer, tmp_path):
    store = write_token_store(documents(spark, []), str(tmp_path), tokenizer)
    assert store.get(1) is None and not rows(store.fetch(store.keys(spark)))


def test_corpus_round_trips_in_order(spark, data_dirs, small_documents, library_ids):
    ids_per_doc = [np.array(library_ids(doc.text), "<u4") for doc in small_documents]
    starts = accumulate(map(len, ids_per_doc), initial=0)
    expected = [
        (doc.doc_id, start, len(ids), zlib.crc32(ids))
        for doc, start, ids in zip(small_documents, starts, ids_per_doc)
    ]
    assert sorted(rows(stored_token_ids(spark, data_dirs["small"]))) == expected


def test_skewed_doc_id_spans_shards_with_consecutive_copy_numbers(
    spark, tmp_path, tokenizer, library_ids
):
    input_rows = sorted(
        [(n, f"text {n}") for n in range(100)]
        + [(50, "same")] * 400
        + [(50, f"{n}") for n in range(300)]
    )
    docs = documents(spark, input_rows).repartition(16)
    store = write_token_store(docs, str(tmp_path), tokenizer, keys_per_index_part=100)
    assert max(store.shard_tokens) < 0.3 * sum(store.shard_tokens)
    fetched = sorted(rows(store.fetch(store.keys(spark))))
    assert [row.copy for row in fetched if row.doc_id == 50] == list(range(701))
    expected = [library_ids(text) for _, text in input_rows]
    assert [np.frombuffer(row.token_ids, "<u4").tolist() for row in fetched] == expected
    assert [row.start for row in fetched] == np.cumsum(
        [0, *map(len, expected[:-1])]
    ).tolist()
    assert store.get(50, copy=700).tolist() == library_ids("text 50")
