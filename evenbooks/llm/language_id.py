"""Language identification by kernel ridge regression on a string kernel.

Uses the blended-spectrum presence kernel: the cosine-normalized number of distinct character
n-grams, up to a maximum length, that two texts share. N-grams are hashed into a fixed number
of features. The Nystroem approximation restricts the regression to a small set of landmark
texts, so fitting is a single pass that sums small matrices. Languages are fitted one-vs-rest.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenbooks.llm.arrays import from_binary_array
from evenbooks.llm.learning import sample_by_hash
from evenbooks.llm.tasks import (
    Batches,
    Columns,
    select_id_and_text,
    map_batches,
    apply_text_udf,
    sanitize_text,
)
from evenbooks.sources.scratch import materialize, drop_working_tables

UNDETERMINED = "und"
FEATURE_BITS = 15
NUM_FEATURES = 1 << FEATURE_BITS
TEXT_BATCH_SIZE = 64
LANDMARK_BATCH_SIZE = 128
NUM_FIT_TASKS = 8

_LETTER_PATTERN = r"\p{L}"
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def extract_ngram_features(texts: Sequence[str], max_ngram: int) -> np.ndarray:
    """Return one boolean row per text, marking its hashed lowercase n-grams of 1 to ``max_ngram`` characters."""
    features = np.zeros((len(texts), NUM_FEATURES), bool)
    for row, text in zip(features, texts):
        code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
        hashes = np.ones(len(code_points) + 1, np.uint32)
        for offset in range(max_ngram):
            hashes = (hashes[:-1] + code_points[offset:]) * _HASH_MULTIPLIER
            hashes ^= hashes >> 15
            row[(hashes >> 32 - FEATURE_BITS).astype(np.intp)] = True
    return features


def normalize_rows(features: np.ndarray) -> np.ndarray:
    """L2-normalize binary feature rows so that their inner products equal the kernel values."""
    nonzero_counts = np.array([np.count_nonzero(row) for row in features], np.float32)
    return features * (1 / np.sqrt(nonzero_counts))[:, None]


@dataclass(frozen=True)
class LanguageModel:
    """Fitted language classifier with one column of ``weights`` per language.

    ``weights`` is the landmarks' feature matrix times their coefficients. Precomputing this product
    gives the same scores as evaluating the kernel against every landmark.
    """

    languages: tuple[str, ...]
    weights: np.ndarray
    longest: int

    def predict(self, text: Column | str = "text") -> Column:
        """Return a struct of the top language, ``lang_pred``, and its regression ``score`` clipped to [0, 1].

        Texts are not truncated. Ties go to the language that sorts first. Returns ``und`` and 0 for a text
        that is null or has no letters, and for every text if the model had no training data.
        """
        return apply_text_udf(
            self._predict, "struct<lang_pred: string, score: double>", text
        )

    def _predict(self, texts: pa.Array) -> pa.Array:
        lang_indices = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        has_letter = pc.match_substring_regex(texts, _LETTER_PATTERN).to_numpy(
            zero_copy_only=False
        )
        valid_rows = np.flatnonzero(has_letter & bool(self.languages))
        for start in range(0, len(valid_rows), TEXT_BATCH_SIZE):
            rows = valid_rows[start : start + TEXT_BATCH_SIZE]
            features = extract_ngram_features(
                texts.take(rows).to_pylist(), self.longest
            )
            outputs = features.astype(np.float32) @ self.weights
            lang_indices[rows] = outputs.argmax(axis=1)
            scores[rows] = outputs.max(axis=1) / np.sqrt(
                [np.count_nonzero(row) for row in features]
            )
        labels = pa.array([*self.languages, UNDETERMINED]).take(lang_indices)
        return pa.StructArray.from_arrays(
            [labels, pa.array(scores.clip(0, 1))], ["lang_pred", "score"]
        )


def fit_language_model(
    examples: DataFrame,
    max_examples: int = 16_000,
    landmarks: int = 512,
    max_ngram: int = 4,
    ridge: float = 0.01,
) -> LanguageModel:
    """Learn from the ``text`` and ``lang`` of at most ``max_examples`` distinct rows, shared evenly by the languages.

    Rows without a language or without a letter teach nothing, and copies count once.
    """
    valid_df = examples.select(
        sanitize_text().alias("text"), F.col("lang").cast("string")
    )
    valid_df = valid_df.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(_LETTER_PATTERN)
    )

    def pack_features(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                np.packbits(extract_ngram_features([text], max_ngram)).tobytes()
                for text in texts.to_pylist()
            ]
        )

    sample_df = sample_by_hash(valid_df, max_examples, ["text", "lang"], stratum="lang")
    sample_df = sample_df.withColumn(
        "pick", F.xxhash64("lang", "text")
    ).repartitionById(NUM_FIT_TASKS, _fit_task_id())
    train_df = materialize(
        sample_df.select(
            "pick",
            "lang",
            apply_text_udf(pack_features, "binary", "text").alias("bits"),
        )
    )
    languages = tuple(
        sorted(row.lang for row in train_df.select("lang").distinct().collect())
    )
    weights = np.zeros((NUM_FEATURES, 0), np.float32)
    if languages:
        landmark_bits = (
            train_df.orderBy("pick").limit(landmarks).toArrow()["bits"].combine_chunks()
        )
        weights = _solve_kernel_ridge(train_df, landmark_bits, languages, ridge)
    drop_working_tables(train_df)
    return LanguageModel(languages, weights, max_ngram)


def _fit_task_id() -> Column:
    return F.pmod("pick", F.lit(NUM_FIT_TASKS)).cast("int")


def _unpack_features(bits: pa.Array) -> np.ndarray:
    return normalize_rows(
        np.unpackbits(from_binary_array(bits)[0]).reshape(-1, NUM_FEATURES).view(bool)
    )


def _iter_chunks(rows: pa.Array, size: int) -> Iterator[pa.Array]:
    return (rows[start : start + size] for start in range(0, len(rows), size))


def _compute_kernel(bits: pa.Array, landmark_bits: pa.Array) -> np.ndarray:
    """Compute the text-by-landmark kernel matrix, in chunks because unpacked rows use 32 times the memory."""

    def compute_block(landmarks: pa.Array) -> np.ndarray:
        basis = _unpack_features(landmarks)
        return np.vstack(
            [
                _unpack_features(texts) @ basis.T
                for texts in _iter_chunks(bits, TEXT_BATCH_SIZE)
            ]
        )

    return np.hstack(
        [
            compute_block(landmarks)
            for landmarks in _iter_chunks(landmark_bits, LANDMARK_BATCH_SIZE)
        ]
    )


def _solve_kernel_ridge(
    train_df: DataFrame, landmark_bits: pa.Array, languages: Sequence[str], ridge: float
) -> np.ndarray:
    """Solve (K^T K + ridge * L) a = K^T Y, where K is the sample-landmark kernel and L the landmark-landmark kernel."""
    num_landmarks = len(landmark_bits)

    def accumulate_normal_equations(batches: Batches) -> Iterator[Columns]:
        total = np.zeros((num_landmarks, num_landmarks + len(languages)))
        for batch in batches:
            batch_kernel = _compute_kernel(batch["bits"], landmark_bits)
            for start in range(0, len(batch), TEXT_BATCH_SIZE):
                block = batch[start : start + TEXT_BATCH_SIZE]
                kernel = batch_kernel[start : start + TEXT_BATCH_SIZE].astype(
                    np.float64
                )
                one_hot = block["lang"].to_numpy(zero_copy_only=False)[
                    :, None
                ] == np.array(languages, object)
                total += kernel.T @ np.hstack([kernel, one_hot])
        yield [[total.tobytes()]]

    partitioned_df = train_df.repartitionById(
        NUM_FIT_TASKS, _fit_task_id()
    ).sortWithinPartitions("pick")
    partial_sums = map_batches(
        partitioned_df, accumulate_normal_equations, "total binary"
    ).collect()
    total = sum(
        np.frombuffer(row.total).reshape(num_landmarks, -1) for row in partial_sums
    )
    basis = _unpack_features(landmark_bits)
    penalty = ridge * (basis @ basis.T + 1e-4 * np.eye(num_landmarks))
    weights = basis.T @ np.linalg.solve(
        total[:, :num_landmarks] + penalty, total[:, num_landmarks:]
    ).astype(np.float32)
    # Quantize the weights so that float32 sums are exact and a text's score does not depend on its batch.
    step_size = 2.0 ** (np.ceil(np.log2(np.abs(weights).sum(axis=0).max())) - 23)
    return (np.round(weights / step_size) * step_size).astype(np.float32)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` for every row, including duplicates; see :meth:`LanguageModel.predict`."""
    return (
        select_id_and_text(docs)
        .select("doc_id", model.predict().alias("found"))
        .select("doc_id", "found.*")
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_score: float = 0.3,
) -> DataFrame:
    """Keep rows predicted as one of ``languages`` (default: all trained languages) with at least ``min_score``.

    Scores are not probabilities: numbers, quoted passages and short length all lower them, so clean prose
    can score below 0.5. Text in a script that was not in the training data scores near 0.
    """
    prediction = model.predict()
    languages = model.languages if languages is None else languages
    return docs.filter(
        prediction["lang_pred"].isin(*languages) & (prediction["score"] >= min_score)
    )
