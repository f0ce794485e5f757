import random
from itertools import combinations

import numpy as np
import pytest

from evenbooks.llm import near_duplicates
from evenbooks.llm.arrays import mix64
from evenbooks.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from evenbooks.llm.queries import near_duplicate_groups
from evenbooks.llm.set_sketch import JaccardEstimator, merge, sketch_sets
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, run_sql
from tests.support.brute_force import find_connected_components
from tests.support.compare import assert_same_rows, rows


def sketch(start, end, registers=160):
    return sketch_sets(
        mix64(np.arange(start, end, dtype=np.uint64)),
        np.array([0, end - start]),
        registers,
    )


def test_merged_sketches_equal_sketch_of_union():
    assert (merge(sketch(0, 3), sketch(2, 5_000)) == sketch(0, 5_000)).all()
    assert (merge(sketch(0, 1), sketch(0, 0)) == sketch(0, 1)).all()


@pytest.mark.parametrize(
    ("first", "end"), [(0, 900), (100, 1_000), (300, 1_200), (0, 450), (900, 1_800)]
)
def test_estimator_approximates_jaccard_similarity(first, end):
    similarity = (min(end, 900) - first) / max(end, 900)
    estimator = JaccardEstimator(
        sketch(0, 900, 2_048)[0],
        900,
        sketch(first, end, 2_048),
        np.array([end - first]),
    )
    assert estimator.similarity() == pytest.approx([similarity], abs=0.04)
    assert estimator.may_reach(0.8).tolist() == [similarity >= 0.8]


def test_pairs_exactly_at_threshold_are_not_pruned():
    for start in range(0, 30_000, 100):
        estimator = JaccardEstimator(
            sketch(start, start + 45)[0],
            45,
            sketch(start + 5, start + 50),
            np.array([45]),
        )
        assert estimator.may_reach(0.8).all()


def shingles(text):
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def test_groups_match_brute_force_when_buckets_span_many_tiles(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_WEIGHT", 8_000)
    rng = random.Random(0)
    base_words = prose(1, 104).split()
    chain_words = prose(2, 400).split()
    long_text = prose(3, 30_000)
    variants = [
        [
            f"w{rng.randrange(3)}" if rng.random() < 0.025 else word
            for word in base_words
        ]
        for _ in range(250)
    ]
    sliding_windows = [
        chain_words[start : start + 49]
        for start in [*range(0, 150, 5), *range(151, 300, 5)]
    ]
    texts = [
        *map(" ".join, variants + sliding_windows),
        *EDGE_CASE_TEXTS * 2,
        "One  two",
        "one\nTWO",
        "É",
        "é",
        long_text,
        f"{long_text} more",
    ]
    texts += [prose(4, 50)] * 150
    rng.shuffle(texts)
    shingle_sets = list(map(shingles, texts))
    overlaps = (
        (a, b, len(shingle_sets[a] & shingle_sets[b]))
        for a, b in combinations(range(len(shingle_sets)), 2)
    )
    edges = [
        (a, b)
        for a, b, overlap in overlaps
        if overlap
        and 100 * overlap
        >= 80 * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    ]
    expected = [
        (n, len(shingle_sets[n]), min(g), n == min(g))
        for g in find_connected_components(set(range(len(shingle_sets))), edges)
        for n in g
    ]
    assert_same_rows(
        find_near_duplicates(documents(spark, enumerate(texts))).drop("text_sha256"),
        expected,
    )


def test_shared_boilerplate_does_not_cause_matches_or_all_pairs_comparison(
    spark, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "BLOCK_WEIGHT", 5_000)
    original_remaining_tiles = near_duplicates._remaining_tiles
    candidate_counts = []
    monkeypatch.setattr(
        near_duplicates,
        "_remaining_tiles",
        lambda df: candidate_counts.append(df.count()) or original_remaining_tiles(df),
    )
    texts = [f"{prose(0, 150)} {prose(n, 50)}" for n in range(1, 1_001)]
    groups_df = find_near_duplicates(
        documents(spark, enumerate([*texts, f"{texts[7]} more"]))
    )
    assert rows(groups_df.filter("NOT kept").select("doc_id", "component_id")) == [
        (1_000, 7)
    ]
    assert candidate_counts[0] < 200


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark):
    text, other_text = prose(0, 100), prose(1, 100)
    expected_rows = [(1, text), (2, other_text), (3, None), (4, None), (None, "alone")]
    docs = documents(
        spark, [*expected_rows, (1, text), (2, f"{text} more"), (None, text), (3, None)]
    )
    assert_same_rows(drop_near_duplicates(docs), documents(spark, expected_rows))


def test_handles_empty_input(spark):
    assert not rows(find_near_duplicates(documents(spark, [])))


def test_corpus_groups_match_reference_sql(spark, data_dirs):
    expected = run_sql(data_dirs["medium"], "near_duplicate_groups")
    assert not all(row.kept for row in rows(expected))
    assert_same_rows(near_duplicate_groups(spark, data_dirs["medium"]), expected)
