"""Tests for the toxicity classifier. The insults are made-up words."""

from statistics import mean

import numpy as np
import pytest

from evenbooks.llm.learning import Presence
from evenbooks.llm.queries import document_toxicity, read_table
from evenbooks.llm.toxicity import (
    drop_toxic,
    fit_toxicity_model,
    minimise_pu_risk,
    score_toxicity,
)
from evenbooks.session import create_local_df
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, add_conflicting_columns
from tests.support.compare import rows

INSULTS = ("Grubnik", "zorfle!", "blatz")


def make_text(n):
    return f"{prose(n, 20)} {INSULTS[n % 3] if n % 5 == 0 else ''} {prose(-n, 20)}"


def labels(spark, label_rows):
    return add_conflicting_columns(
        create_local_df(spark, label_rows, "doc_id bigint, toxic int")
    )


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model with a third of the toxic documents labelled positive and all clean documents unlabelled."""
    docs = documents(
        spark,
        [(n, make_text(n)) for n in [*range(900), 0, 0]] + [(None, "x"), (900, None)],
    )
    label_rows = [(n, 1) for n in range(0, 300, 5)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (5_000, 1),
    ]
    return fit_toxicity_model(docs, labels(spark, label_rows), prior=0.2)


def test_positive_unlabelled_training_classifies_holdout_texts(spark, model):
    holdout_df = documents(spark, [(n, make_text(n)) for n in range(1_000, 1_300)])
    assert all(
        row.predicted == (row.doc_id % 5 == 0)
        for row in rows(score_toxicity(holdout_df, model))
    )
    assert rows(drop_toxic(holdout_df, model)) == [
        row for row in rows(holdout_df) if row.doc_id % 5
    ]


def test_handles_edge_case_rows_and_detects_insult_at_end_of_long_text(spark, model):
    long_text = prose(1, 300_000)
    input_rows = [(None, text) for text in EDGE_CASE_TEXTS] + [
        (1, long_text),
        (2, f"{long_text} blatz"),
        (2, f"{long_text} blatz"),
    ]
    actual = rows(score_toxicity(documents(spark, input_rows), model))
    assert [row.predicted for row in actual] == [0] * (len(EDGE_CASE_TEXTS) + 1) + [
        1,
        1,
    ]
    assert 0 <= actual[0].score == actual[1].score == min(row.score for row in actual)


def test_clean_class_risk_stays_non_negative_when_model_can_overfit():
    one_hot_features = Presence(np.arange(100), np.arange(101))
    is_positive = np.arange(100) < 20
    weights, bias = minimise_pu_risk(one_hot_features, is_positive, 0.3, np.zeros(100))
    scores = 1 / (1 + np.exp(-weights - bias))
    assert scores[~is_positive].mean() - 0.3 * scores[is_positive].mean() > -0.05


@pytest.mark.parametrize("given", [[], [(1, "blatz")]])
def test_scores_are_zero_without_positive_labels(spark, given):
    docs = documents(spark, given)
    assert rows(
        score_toxicity(docs, fit_toxicity_model(docs, labels(spark, [(1, 0)])))
    ) == [(1, 0, 0)] * len(given)


def test_recall_and_false_positive_rate_on_holdout_documents(spark, data_dirs):
    scored_df = document_toxicity(spark, data_dirs["medium"]).filter("held_out")
    holdout_rows = rows(
        scored_df.join(read_table(spark, data_dirs["medium"], "labels"), "doc_id")
    )
    assert mean(row.predicted for row in holdout_rows if row.toxic) >= 0.6
    assert mean(row.predicted for row in holdout_rows if not row.toxic) <= 0.02
