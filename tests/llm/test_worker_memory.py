"""Tests for Python worker memory usage. All texts and words are synthetic."""

import tracemalloc
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from evenbooks.llm import language_id, tasks, tokenizing, word_memory
from evenbooks.llm.queries import TOKENIZER_FILE
from evenbooks.session import create_local_df
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose

MB = 1 << 20


@pytest.fixture
def encoder():
    return tokenizing.CachingWordEncoder(
        Path(tokenizing.resolve_vocabulary_path(TOKENIZER_FILE)).read_bytes()
    )


def test_word_cache_has_low_memory_overhead_per_entry(encoder, monkeypatch):
    num_words = 30_000
    texts = pa.array([" ".join(f"w{n}" for n in range(num_words))])
    encoder.encode(pa.array(["imports happen here"]))
    baseline_arrow_bytes = pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        payload_bytes = encoder.encode(texts)[0].nbytes + texts.nbytes
        retained_bytes = (
            tracemalloc.get_traced_memory()[0]
            + pa.total_allocated_bytes()
            - baseline_arrow_bytes
        )
    finally:
        tracemalloc.stop()
    assert retained_bytes < payload_bytes + 40 * num_words

    cache_misses = []
    original_through_library = encoder._through_library
    monkeypatch.setattr(
        encoder,
        "_through_library",
        lambda words: cache_misses.extend(words) or original_through_library(words),
    )
    encoder.encode(texts)
    assert not cache_misses


@pytest.mark.parametrize("distinct_hashes", [1, 7, 1 << 63])
def test_token_ids_are_correct_under_cache_eviction_and_hash_collisions(
    encoder, library_ids, monkeypatch, distinct_hashes
):
    original_word_hashes = word_memory.word_hashes
    monkeypatch.setattr(
        word_memory,
        "word_hashes",
        lambda words: original_word_hashes(words) % np.uint64(distinct_hashes),
    )
    monkeypatch.setattr(tokenizing, "MAX_REMEMBERED_WORDS", 40)
    for texts in [
        [""],
        *([prose(n % 4, 60), *EDGE_CASE_TEXTS[1:]] for n in range(8)),
        [""],
    ]:
        ids, offsets = encoder.encode(pa.array(texts))
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
            library_ids(text)[:-1] for text in texts
        ]


def test_training_task_never_materializes_full_dense_landmark_matrix(
    spark, monkeypatch
):
    num_landmarks = 512
    dense_matrix_bytes = 4 * num_landmarks * language_id.NUM_FEATURES

    def map_batches_with_memory_check(df, func, schema):
        def run(batches):
            tracemalloc.start()
            try:
                yield from func(batches)
                peak_bytes = tracemalloc.get_traced_memory()[1]
            finally:
                tracemalloc.stop()
            if peak_bytes > 0.6 * dense_matrix_bytes:
                raise MemoryError(f"a task held {peak_bytes // MB} MB")

        return tasks.map_batches(df, run, schema)

    monkeypatch.setattr(language_id, "map_batches", map_batches_with_memory_check)
    train_df = documents(
        spark, [(n, prose(n, 20), f"l{n % 2}") for n in range(600)], ", lang string"
    )
    assert language_id.fit_language_model(
        train_df, landmarks=num_landmarks
    ).languages == ("l0", "l1")


@pytest.mark.parametrize(
    "stage", [corpus_pipeline.remove_toxic, corpus_pipeline.remove_unknown_languages]
)
def test_lazily_evaluated_filter_sends_small_arrow_batches_to_python(
    spark, tmp_path, configure, monkeypatch, stage
):
    configure("spark.sql.execution.arrow.maxBytesPerBatch", "64m")
    original_text_blocks = tasks._text_blocks

    def text_blocks_with_size_check(texts, limit):
        if texts.nbytes > 5 * MB:
            raise MemoryError(f"a batch held {texts.nbytes // MB} MB")
        return original_text_blocks(texts, limit)

    monkeypatch.setattr(tasks, "_text_blocks", text_blocks_with_size_check)
    create_local_df(spark, [(0, 0)], "doc_id bigint, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    text_expr = "concat(repeat('kalo minu ', 5000), id) AS text"
    docs = spark.range(160, numPartitions=1).selectExpr(
        "id AS doc_id", text_expr, "'aa' AS lang"
    )
    assert stage(spark, docs, str(tmp_path)).count() == 160
