import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra import numpy as arrays

from evenbooks.llm.learning import Vocabulary, sample_by_hash
from evenbooks.llm.parcels import serialize_arrays, deserialize_arrays
from evenbooks.llm.tasks import select_id_and_text
from evenbooks.llm.words import tokenize_words, tokenize_on_whitespace
from tests.support.compare import rows


@settings(deadline=None)
@given(st.lists(st.text("aAbé\x00 \n\v", max_size=40), max_size=6), st.integers(1, 3))
def test_ngram_hashes_match_iff_ngrams_are_equal(texts, ngram_size):
    tokenized_texts = [text.encode().lower().split() for text in texts]
    expected = [
        [tuple(words[n : n + ngram_size]) for n in range(len(words) - ngram_size + 1)]
        for words in tokenized_texts
    ]
    hashes, offsets = tokenize_on_whitespace(pa.array(["skipped", *texts])[1:]).ngrams(
        ngram_size
    )
    assert np.diff(offsets).tolist() == list(map(len, expected))
    pairs = set(zip(hashes.tolist(), sum(expected, [])))
    assert len(pairs) == len(set(hashes.tolist())) == len(set(sum(expected, [])))


def test_tokenize_words_ignores_punctuation_and_case():
    raw_hashes, normalized_hashes = (
        tokenize_words(pa.array([text])).hashes.tolist()
        for text in ("«ÉTÉ»—“it’s”, 2.0!", "été it s 2 0")
    )
    assert raw_hashes == normalized_hashes


def test_presence_counts_each_vocabulary_word_once():
    vocabulary = Vocabulary(tokenize_words(pa.array(["one two"])).hashes)
    features = vocabulary.presence(
        tokenize_words(pa.array(["one one two", "", "three", "two"]))
    )
    assert features.times(np.ones(2)).tolist() == [2, 0, 0, 1]
    assert sorted(features.transposed(2).times(np.ones(4))) == [1, 2]


@settings(deadline=None)
@given(
    st.lists(
        arrays.arrays(
            st.sampled_from(["<i8", "<u8", "<i4", "<f4"]), st.integers(0, 20)
        ),
        max_size=4,
    )
)
def test_array_serialization_round_trips(input_arrays):
    assert [
        (a.dtype, a.tobytes())
        for a in deserialize_arrays(serialize_arrays(input_arrays))
    ] == [(a.dtype, a.tobytes()) for a in input_arrays]


def test_sample_is_bounded_stratified_and_independent_of_partitioning(spark):
    df = spark.range(9_000).selectExpr(
        "IF(id % 3 = 0, -1, id) AS key", "IF(id < 30, 'rare', 'usual') AS kind"
    )
    first_sample, second_sample = (
        sorted(rows(sample_by_hash(df.repartition(n), 100, ["key"], "kind")))
        for n in (2, 5)
    )
    assert first_sample == second_sample and len(first_sample) == 100
    assert sum(row.kind == "rare" for row in first_sample) == 21


def test_invalid_utf8_bytes_become_replacement_characters(spark):
    assert rows(
        select_id_and_text(
            spark.sql("SELECT 1 AS doc_id, CAST(X'61C2' AS string) AS text")
        )
    ) == [(1, "a\ufffd")]
