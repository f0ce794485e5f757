"""Toxicity scoring with non-negative positive-unlabelled learning (Kiryo, Niu, du Plessis and Sugiyama, 2017).

Moderators label toxic texts, but the rest are never verified as clean. The risk on clean texts is
therefore estimated as the risk on unlabelled texts minus the toxic share implied by the class prior.
Overfitting drives that estimate below zero, in which case training takes a gradient ascent step on it.

The classifier is linear in binary features for words and word prefixes, which inflected forms share.
Weights are non-negative, so padding a toxic passage with harmless text never lowers its score.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenbooks.llm.arrays import (
    to_list_array,
    unique_counts,
    factorize,
    from_list_array,
    parent_indices,
)
from evenbooks.llm.learning import Presence, Vocabulary, sample_by_hash, minimize_adam
from evenbooks.llm.tasks import (
    Columns,
    select_id_and_text,
    map_texts,
    apply_text_udf,
    sanitize_text,
)
from evenbooks.llm.words import tokenize_with_prefixes
from evenbooks.sources.scratch import materialize, drop_working_tables

TOXICITY_THRESHOLD = 0.3
PREFIX_LENGTHS = (4, 5, 6, 7)
# A term's score is the log-likelihood ratio of "occurs only in toxic texts" to "occurs equally in all texts".
MIN_TERM_SCORE = 2.5
# Penalty per unit of weight, in misclassified toxic examples. It doubles for a term scoring WEAK_TERM_SCORE.
L1_PENALTY = 0.05
WEAK_TERM_SCORE = 5.0


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


@dataclass(frozen=True)
class ToxicityModel:
    vocabulary: Vocabulary
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str = "text") -> Column:
        """Score a text from 0 to 1 using all its words. Null or empty text gets the model's minimum score."""
        return apply_text_udf(self._score, "double", text)

    def _score(self, texts: pa.Array) -> pa.Array:
        features = self.vocabulary.presence(
            *tokenize_with_prefixes(texts, PREFIX_LENGTHS)
        )
        return pa.array(_sigmoid(features.times(self.weights) + self.bias))


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    prior: float | None = None,
    max_toxic: int = 4_000,
    max_unlabelled: int = 12_000,
    max_terms: int = 3_000,
) -> ToxicityModel:
    """Train on up to ``max_toxic`` documents with ``labels.toxic`` = 1 and ``max_unlabelled`` sampled from all.

    ``prior`` is the toxic fraction of all documents. It defaults to the toxic fraction of the labelled
    ones, which is the only use of label 0. Null labels and ids are ignored, duplicate ids count once,
    and conflicting labels resolve to toxic. With no toxic examples, every score is 0.
    """
    if prior is not None and not 0 < prior <= 1:
        raise ValueError("the prior must be above 0 and at most 1")
    docs = docs.select("doc_id", sanitize_text().alias("text")).filter(
        "doc_id IS NOT NULL"
    )
    doc_labels = labels.groupBy("doc_id").agg(
        F.max((F.col("toxic").cast("int") == 1).cast("int")).alias("toxic")
    )
    doc_labels = materialize(
        doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    prior = doc_labels.agg(F.avg("toxic")).first()[0] if prior is None else prior
    toxic_ids = F.broadcast(
        sample_by_hash(doc_labels.filter("toxic = 1"), max_toxic, ["doc_id"])
    )
    toxic = (
        docs.join(toxic_ids, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.max("text").alias("text"))
    )
    unlabelled = sample_by_hash(docs, max_unlabelled, ["doc_id"])
    examples = toxic.withColumn("is_toxic", F.lit(True)).unionByName(
        unlabelled.withColumn("is_toxic", F.lit(False))
    )
    sample = materialize(examples)
    terms, term_scores = _select_terms(sample, prior, max_terms)
    vocabulary = Vocabulary(terms)

    def encode_terms(texts: pa.Array) -> pa.Array:
        return to_list_array(
            *vocabulary.presence(*tokenize_with_prefixes(texts, PREFIX_LENGTHS))
        )

    encoded_df = sample.select(
        "doc_id",
        "is_toxic",
        apply_text_udf(encode_terms, "array<int>", "text").alias("terms"),
    )
    table = encoded_df.toArrow().sort_by(
        [("is_toxic", "ascending"), ("doc_id", "ascending")]
    )
    drop_working_tables(doc_labels, sample)
    is_toxic = table["is_toxic"].to_numpy()
    if not is_toxic.any():
        return ToxicityModel(vocabulary, np.zeros(0), -np.inf)
    features = Presence(*from_list_array(table["terms"].combine_chunks()))
    penalties = L1_PENALTY * (1 + WEAK_TERM_SCORE / term_scores)
    return ToxicityModel(
        vocabulary, *minimise_pu_risk(features, is_toxic, prior, penalties)
    )


def _select_terms(
    sample: DataFrame, prior: float, max_terms: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of the highest-scoring terms, and their scores."""

    def count_doc_frequencies(batch: pa.RecordBatch) -> Columns:
        terms = tokenize_with_prefixes(batch["text"], PREFIX_LENGTHS)
        unique_hashes, codes = factorize(
            np.concatenate([group.hashes for group in terms])
        )
        pairs, _ = unique_counts(
            codes * len(batch)
            + np.concatenate([parent_indices(group.bounds) for group in terms])
        )
        codes, rows = np.divmod(pairs, len(batch))
        is_toxic = batch["is_toxic"].to_numpy(zero_copy_only=False)[rows]
        doc_freqs = (
            np.bincount(codes[mask], minlength=len(unique_hashes))
            for mask in (is_toxic, ~is_toxic)
        )
        return [unique_hashes.view(np.int64), *doc_freqs]

    num_toxic, num_unlabelled = sample.agg(
        F.count_if("is_toxic"), F.count_if(~F.col("is_toxic"))
    ).first()
    if not num_toxic or not num_unlabelled:
        return np.zeros(0, np.uint64), np.zeros(0)
    # Probability that a sampled text containing the term is a toxic example, under each hypothesis.
    p_neutral = num_toxic / (num_toxic + num_unlabelled)
    p_toxic = num_toxic / (num_toxic + prior * num_unlabelled)
    toxic_llr = math.log(p_toxic / p_neutral)
    unlabelled_llr = math.log((1 - p_toxic) / (1 - p_neutral))
    top_terms = (
        map_texts(
            sample,
            count_doc_frequencies,
            "term bigint, toxic bigint, unlabelled bigint",
        )
        .groupBy("term")
        .agg(
            (toxic_llr * F.sum("toxic") + unlabelled_llr * F.sum("unlabelled")).alias(
                "evidence"
            )
        )
        .filter(F.col("evidence") >= MIN_TERM_SCORE)
        .orderBy(F.desc("evidence"), "term")
        .limit(max_terms)
        .toArrow()
    )
    terms, order = np.unique(
        top_terms["term"].to_numpy().view(np.uint64), return_index=True
    )
    return terms, top_terms["evidence"].to_numpy()[order]


def minimise_pu_risk(
    features: Presence,
    is_positive: np.ndarray,
    prior: float,
    penalties: np.ndarray,
    steps: int = 300,
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimise the non-negative PU risk with sigmoid loss, plus an L1 penalty.

    The risk is ``prior * E_p[loss as positive] + max(0, E_u[loss as negative] - prior * E_p[loss as negative])``.
    It is measured in units of positive examples, as are the per-feature ``penalties`` per unit of weight.
    """
    features_t = features.transposed(len(penalties))
    zeros = np.zeros(len(penalties))
    pos_coefs = is_positive.astype(np.float64)
    neg_coefs = (
        ~is_positive * pos_coefs.sum() / max((~is_positive).sum(), 1) / prior
        - pos_coefs
    )

    def gradient(params: np.ndarray) -> np.ndarray:
        scores = _sigmoid(features.times(params[:-1]) + params[-1])
        is_overfitting = neg_coefs @ scores < 0
        logit_grads = (
            scores
            * (1 - scores)
            * (-neg_coefs if is_overfitting else neg_coefs - pos_coefs)
        )
        return np.append(features_t.times(logit_grads) + penalties, logit_grads.sum())

    params = minimize_adam(
        gradient,
        np.append(zeros, math.log(prior)),
        steps,
        rate=0.1,
        floor=np.append(zeros, -np.inf),
    )
    return params[:-1], float(params[-1])


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (1 if score >= ``threshold``, else 0), keeping duplicate rows."""
    scored = select_id_and_text(docs).select("doc_id", model.score().alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Keep only the rows that score below ``threshold``."""
    return docs.filter(model.score() < threshold)
