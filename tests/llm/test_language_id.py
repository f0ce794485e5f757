from statistics import mean

import numpy as np
import pytest

from evenbooks.llm.language_id import (
    fit_language_model,
    identify_languages,
    filter_by_language,
    extract_ngram_features,
    normalize_rows,
)
from evenbooks.llm.queries import document_languages, read_table
from tests.llm.corpus import documents, prose
from tests.support.compare import rows

SYLLABLES = {
    "aa": ("ka", "lo", "mi", "nu"),
    "bb": ("sch", "ung", "ei", "tz"),
    "cc": ("да", "не", "ко", "ми"),
}
EXAMPLES = [
    (n, prose(n, 3 + n % 40, SYLLABLES[lang]), lang)
    for n, lang in enumerate(list(SYLLABLES) * 20)
]


@pytest.fixture(scope="module")
def model(spark):
    noise_rows = [
        (None, None, "aa"),
        (90, "123", "dd"),
        (91, "unlabelled", None),
        *EXAMPLES[:3],
    ]
    return fit_language_model(documents(spark, EXAMPLES + noise_rows, ", lang string"))


def test_kernel_equals_cosine_similarity_of_ngram_sets():
    texts = ["The cat sat on the mat", "the bat sat, at last"]
    ngram_sets = [
        {f" {t.lower()} "[i : i + n] for n in (1, 2, 3) for i in range(len(t) + 3 - n)}
        for t in texts
    ]
    left, right = normalize_rows(extract_ngram_features(texts, 3))
    assert left @ right == pytest.approx(
        len(ngram_sets[0] & ngram_sets[1])
        / (len(ngram_sets[0]) * len(ngram_sets[1])) ** 0.5,
        abs=1e-6,
    )


def test_matches_exact_kernel_ridge_regression_when_all_examples_are_landmarks(
    spark, model
):
    holdout_texts = [
        prose(100 + n, 12, SYLLABLES["aa"][:n] + SYLLABLES["bb"]) for n in range(5)
    ]
    train_features = normalize_rows(
        extract_ngram_features([text for _, text, _ in EXAMPLES], 4)
    ).astype(float)
    targets = np.array(
        [[lang == label for label in SYLLABLES] for _, _, lang in EXAMPLES], float
    )
    coefficients = np.linalg.solve(
        train_features @ train_features.T + 0.01 * np.eye(len(train_features)), targets
    )
    expected = (
        (
            normalize_rows(extract_ngram_features(holdout_texts, 4))
            @ train_features.T
            @ coefficients
        )
        .max(axis=1)
        .clip(0, 1)
    )
    actual = sorted(
        rows(identify_languages(documents(spark, enumerate(holdout_texts)), model))
    )
    assert [row.score for row in actual] == pytest.approx(expected, abs=2e-3)


def test_handles_edge_case_rows(spark, model):
    digit_prefixed_text = "1234 " * 300_000 + prose(0, 50, SYLLABLES["cc"])
    input_rows = [
        (1, None),
        (2, ""),
        (3, "12 ?! 😀"),
        (4, digit_prefixed_text),
        *[(5, "SCHUNG EITZ")] * 2,
        (None, "kalo"),
    ]
    actual = rows(identify_languages(documents(spark, input_rows), model))
    assert [row[:2] for row in actual] == list(
        zip([1, 2, 3, 4, 5, 5, None], ["und"] * 3 + ["cc", "bb", "bb", "aa"])
    )
    assert [row.score for row in actual[:3]] == [0, 0, 0] and actual[4] == actual[5]


def test_filter_keeps_requested_languages_and_all_columns(spark, model):
    docs = documents(
        spark,
        [row[:2] for row in EXAMPLES[30:33]] + [(1, None), (2, "漢字かな交じり文です")],
    )
    assert rows(filter_by_language(docs, model)) == rows(docs)[:3]
    assert rows(filter_by_language(docs, model, ["bb"])) == rows(docs)[1:2]


def test_filter_keeps_prose_with_score_lowered_by_numeric_content(spark, model):
    docs = documents(
        spark, [(1, f"{EXAMPLES[30][1]} {' '.join(map(str, range(100, 300)))}")]
    )
    (prediction,) = rows(identify_languages(docs, model))
    assert prediction.lang_pred == EXAMPLES[30][2] and prediction.score < 0.5
    assert rows(filter_by_language(docs, model)) == rows(docs), prediction


def test_empty_training_set_predicts_undetermined(spark):
    empty_df = documents(spark, [], ", lang string")
    model = fit_language_model(empty_df)
    assert rows(identify_languages(documents(spark, [(1, "text")]), model)) == [
        (1, "und", 0)
    ]
    assert not rows(identify_languages(empty_df, model))


def test_accuracy_on_holdout_documents(spark, data_dirs):
    predictions_df = document_languages(spark, data_dirs["medium"])
    holdout_rows = rows(
        predictions_df.filter("held_out").join(
            read_table(spark, data_dirs["medium"], "documents"), "doc_id"
        )
    )
    assert (
        len(holdout_rows) > 300
        and mean(row.lang_pred == row.lang for row in holdout_rows) >= 0.99
    )
