import math
import zlib
from collections import Counter
from dataclasses import replace
from itertools import pairwise, product

import numpy as np
import pytest

from evenbooks.llm import seating
from evenbooks.llm.perplexity import score_texts
from evenbooks.llm.pitman_yor import PitmanYorPrior, fit_pitman_yor
from evenbooks.llm.queries import document_perplexity
from tests.llm.corpus import EDGE_CASE_TEXTS, documents
from tests.support.compare import assert_same_rows, rows

PRIOR = PitmanYorPrior(
    discount=0.6, strength=2.0, parent_discount=0.4, parent_strength=3.0
)
TRAINING = ["a b a b a b c", "A b", "a b", "c c c a", None]


def tokens(text):
    return [*(text or "").encode().lower().split(), None]


def compute_seating_weights(customers, discount):
    """Return the total seating weight per table count by enumerating the Chinese restaurant process."""
    seatings = Counter({(1,): 1.0})
    for _ in range(customers - 1):
        previous, seatings = seatings, Counter()
        for sizes, weight in previous.items():
            seatings[(*sizes, 1)] += weight
            for table, size in enumerate(sizes):
                seatings[(*sizes[:table], size + 1, *sizes[table + 1 :])] += weight * (
                    size - discount
                )
    return np.bincount(list(map(len, seatings)), list(seatings.values()))


def test_sampled_table_counts_follow_seating_weights():
    weights = compute_seating_weights(6, 0.6) * 1.5 ** np.arange(7)
    samples = seating.sample_table_counts(
        np.full(100_000, 6), np.full(100_000, 1.5), 0.6, np.random.default_rng(0)
    )
    assert np.bincount(samples) / len(samples) == pytest.approx(
        weights / weights.sum(), abs=0.006
    )


@pytest.mark.parametrize("pull", [0.001, 1.0, 30.0, 500.0, 100_000.0])
def test_large_count_approximation_matches_stirling_table(pull):
    log_weights = seating.compute_log_stirling(1_000, 0.8)[-1] + np.arange(
        1_001
    ) * math.log(pull)
    samples = seating.sample_table_counts(
        np.full(20_000, 1_000), np.full(20_000, pull), 0.8, np.random.default_rng(0)
    )
    assert samples.mean() == pytest.approx(
        np.average(np.arange(1_001), weights=np.exp(log_weights - log_weights.max())),
        rel=0.03,
    )


@pytest.fixture(scope="module")
def model(spark):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("evenbooks.llm.parcels.FAN_OUT", 3)
        return fit_pitman_yor(
            documents(spark, [(1, text) for text in TRAINING]),
            PRIOR,
            burn_in=1,
            samples=1,
        )


def enumerate_possible_scores(texts):
    """Yield the scores of ``texts`` for every seating of the training data, using the standard Pitman-Yor formula."""
    counts = Counter(
        pair for text in TRAINING for pair in pairwise([None, *tokens(text)])
    )

    def predict(word, customers, tables, discount, strength, base):
        discounted_count = customers.get(word, 0) - discount * tables.get(word, 0)
        return (
            discounted_count + (strength + discount * sum(tables.values())) * base
        ) / (strength + sum(customers.values()))

    for table_counts in product(*(range(1, count + 1) for count in counts.values())):
        tables = dict(zip(counts, table_counts))
        parent_customers = Counter(
            word for (_, word), count in tables.items() for _ in range(count)
        )
        for parent_tables in product(
            *(range(1, count + 1) for count in parent_customers.values())
        ):

            def bigram_probability(context, word):
                parent_args = (
                    dict(zip(parent_customers, parent_tables)),
                    PRIOR.parent_discount,
                    PRIOR.parent_strength,
                )
                context_counts = (
                    {w: n for (u, w), n in by_bigram.items() if u == context}
                    for by_bigram in (counts, tables)
                )
                return predict(
                    word,
                    *context_counts,
                    PRIOR.discount,
                    PRIOR.strength,
                    predict(word, parent_customers, *parent_args, 1 / 5),
                )

            yield [
                sum(
                    math.log10(bigram_probability(*pair))
                    for pair in pairwise([None, *tokens(text)])
                )
                for text in texts
            ]


def test_scores_match_a_valid_seating(spark, model):
    texts = ["a b", "b a c c", "unseen a", "", "c unseen unseen b b"]
    actual = [
        row.score
        for row in sorted(rows(score_texts(documents(spark, enumerate(texts)), model)))
    ]
    assert any(
        np.allclose(actual, scores, rtol=0, atol=1e-8)
        for scores in enumerate_possible_scores(texts)
    )


def test_edge_case_scores_are_independent_of_tile_replication_and_fan_out(
    spark, model, monkeypatch
):
    input_rows = (
        [(None, text) for text in EDGE_CASE_TEXTS]
        + [(1, "a b")] * 3
        + [(1, "b a"), (2, "a b " * 300_000)]
    )
    scored_rows = rows(score_texts(documents(spark, input_rows), model))
    assert Counter(row[:2] for row in scored_rows) == Counter(
        (doc_id, len(tokens(text))) for doc_id, text in input_rows
    )
    assert all(-math.inf < row.score < 0 and row.perplexity > 1 for row in scored_rows)
    reversed_score, *forward_scores = sorted(
        row.score for row in scored_rows if row.doc_id == 1
    )
    assert reversed_score < forward_scores[0] == forward_scores[2]
    monkeypatch.setattr("evenbooks.llm.parcels.FAN_OUT", 3)
    replicated_model = replace(model, tile_copies=dict.fromkeys(range(0, 9, 2), 3))
    assert_same_rows(
        score_texts(documents(spark, input_rows), replicated_model), scored_rows
    )


def test_handles_empty_input(spark):
    model = fit_pitman_yor(documents(spark, []), burn_in=0, samples=1)
    assert rows(score_texts(documents(spark, [(1, "a b")]), model)) == [
        (1, 3, 0, 0, 0, 1)
    ]
    assert not rows(score_texts(documents(spark, []), model))


def test_corpus_counts_are_exact_and_holdout_scores_beat_unigram_baseline(
    spark, data_dirs, small_documents
):
    holdout_mask = [
        zlib.crc32(str(doc.doc_id).encode()) % 7 == 2 for doc in small_documents
    ]
    counts = Counter(
        t
        for doc, is_holdout in zip(small_documents, holdout_mask)
        if not is_holdout
        for t in tokens(doc.text)
    )
    actual = sorted(rows(document_perplexity(spark, data_dirs["small"])))
    for row, doc, is_holdout in zip(actual, small_documents, holdout_mask, strict=True):
        doc_tokens = tokens(doc.text)
        assert row[:5] == (
            doc.doc_id,
            is_holdout,
            len(doc_tokens),
            sum(token in counts for token in doc_tokens),
            counts.total(),
        )
        unigram_score = sum(
            math.log10((counts[token] + 1) / (counts.total() + len(counts) + 1))
            for token in doc_tokens
        )
        assert row.base_score == pytest.approx(unigram_score, rel=1e-9)
    assert sum(row.score - row.base_score for row in actual if row.held_out) > 0
