"""License statement detection with a trained paragraph classifier.

A multinomial logistic regression on word 1- to 3-grams labels every paragraph with a license family,
``unknown`` (a license outside the known families) or no license. It is trained on augmented
templates and on negative examples sampled from the corpus. Held-out examples, including unseen
licenses, calibrate the temperature and the confidence threshold below which a family becomes
``unknown``. A prediction is confirmed only if the paragraph closely matches one of its family's templates.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenbooks.llm.arrays import (
    to_binary_array,
    to_list_array,
    sizes_to_offsets,
    from_binary_array,
    from_list_array,
    parent_indices,
)
from evenbooks.llm.learning import Presence, Vocabulary, sample_by_hash, minimize_adam
from evenbooks.llm.license_templates import (
    LICENSE_FAMILIES,
    OTHER_LICENSE_NAMES,
    STATEMENT_TEMPLATES,
    LicenseFamily,
)
from evenbooks.llm.tasks import Columns, select_id_and_text, map_texts, apply_text_udf
from evenbooks.llm.words import Words, tokenize_words

UNKNOWN = "unknown"
# A prediction is confirmed if the paragraph contains this fraction of the n-grams in one of its family's templates.
MIN_TEMPLATE_MATCH = 0.8
# Lines with these byte lengths are treated as hard-wrapped and joined to the next line, unless they end a sentence.
WRAPPED_LINE_LENGTHS = range(50, 101)
EXAMPLES_PER_CLASS = 240

_FINDING_SCHEMA = "struct<start: bigint, length: bigint, family: string, probability: double, template_match: double>"
# Class indices: no license, unknown, then one per family.
_NONE, _UNKNOWN, _FIRST_FAMILY = 0, 1, 2


def split_paragraphs(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split a batch of texts into paragraphs, keeping line endings. Return the paragraphs and per-text offsets."""
    data, text_offsets = from_binary_array(texts)
    line_offsets = np.union1d(np.flatnonzero(data == ord("\n")) + 1, text_offsets)
    ends = line_offsets[1:]
    sizes = np.diff(line_offsets)
    last_bytes = data.take(
        ends - 2 - (data.take(ends - 2, mode="clip") == ord("\r")), mode="clip"
    )
    is_wrapped = (
        (sizes >= WRAPPED_LINE_LENGTHS.start)
        & (sizes < WRAPPED_LINE_LENGTHS.stop)
        & ~np.isin(last_bytes, list(b".!?"))
    )
    paragraph_offsets = np.union1d(ends[~is_wrapped], text_offsets)
    return to_binary_array(data, paragraph_offsets).view(
        pa.large_string()
    ), np.searchsorted(paragraph_offsets, text_offsets)


def _extract_ngrams(paragraphs: pa.Array | Sequence[str]) -> list[Words]:
    words = tokenize_words(
        paragraphs
        if isinstance(paragraphs, pa.Array)
        else pa.array(paragraphs, pa.string())
    )
    return [words, words.ngrams(2), words.ngrams(3)]


def _render_statements(family: LicenseFamily) -> list[str]:
    return [
        template.format(name)
        for name in family.names
        for template in STATEMENT_TEMPLATES
    ] + list(family.notices)


def _build_templates(family: LicenseFamily) -> list[str]:
    """Return the templates used to confirm a family: its statements, notices and multi-word names."""
    return _render_statements(family) + [name for name in family.names if " " in name]


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class LicenseModel:
    families: tuple[str, ...]
    vocabulary: Vocabulary
    weights: np.ndarray
    bias: np.ndarray
    min_confidence: float
    templates: tuple[Presence, ...]

    def findings(self, text: Column | str = "text") -> Column:
        """Return an array with one struct per paragraph that states a license; empty for null or empty text.

        ``start`` (0-based) and ``length`` give the paragraph's character span. ``probability`` is that of
        the predicted family, or of any license for ``unknown``. ``template_match`` is the highest
        fraction of a template's n-grams found in the paragraph.
        """
        return apply_text_udf(self._findings, f"array<{_FINDING_SCHEMA}>", text)

    def _findings(self, texts: pa.Array) -> pa.Array:
        paragraphs, offsets = split_paragraphs(texts)
        features = self.vocabulary.presence(*_extract_ngrams(paragraphs))
        probs = _softmax(features.times(self.weights) + self.bias)
        license_rows = np.flatnonzero(probs[:, _NONE] < 0.5)
        probs = probs[license_rows].astype(np.float64)
        family_ids = probs[:, _FIRST_FAMILY:].argmax(axis=1)
        confidence = probs[:, _FIRST_FAMILY:].max(axis=1)
        is_known = confidence >= self.min_confidence
        matches = [
            self._template_match(features.row(row), family_id)
            for row, family_id in zip(license_rows, family_ids)
        ]
        char_offsets = sizes_to_offsets(pc.utf8_length(paragraphs).to_numpy())
        fields = {
            "start": char_offsets[license_rows]
            - char_offsets[offsets[parent_indices(offsets)[license_rows]]],
            "length": np.diff(char_offsets)[license_rows],
            "family": pa.array([*self.families, UNKNOWN]).take(
                np.where(is_known, family_ids, len(self.families))
            ),
            "probability": np.where(is_known, confidence, 1 - probs[:, _NONE]),
            "template_match": np.where(is_known, matches, 0.0),
        }
        return to_list_array(
            pa.StructArray.from_arrays(fields.values(), list(fields)),
            np.searchsorted(license_rows, offsets),
        )

    def _template_match(self, term_ids: np.ndarray, family_id: int) -> float:
        term_mask = np.zeros(len(self.vocabulary))
        term_mask[term_ids] = 1
        templates = self.templates[family_id]
        return (templates.times(term_mask) / np.diff(templates.bounds)).max()


def fit_license_model(
    docs: DataFrame,
    families: Mapping[str, LicenseFamily] = LICENSE_FAMILIES,
    max_documents: int = 1_000,
    max_paragraphs: int = 3_000,
    seed: int = 0,
) -> LicenseModel:
    """Train the classifier on the families' templates and negative examples sampled from the corpus.

    At most ``max_paragraphs`` negatives are taken from ``max_documents`` documents. Sampled paragraphs
    that resemble a template are excluded because they may be real license statements.
    """
    rng = np.random.default_rng(seed)
    train_unknown = LicenseFamily(OTHER_LICENSE_NAMES[::2] + OTHER_LICENSE_NAMES[1::4])
    holdout_unknown = LicenseFamily(OTHER_LICENSE_NAMES[3::4])
    statements = [
        _render_statements(family) for family in (train_unknown, *families.values())
    ]
    ngrams = _extract_ngrams([statement for group in statements for statement in group])
    vocabulary = Vocabulary(np.concatenate([terms.hashes for terms in ngrams]))
    negatives = _sample_negative_paragraphs(
        docs, vocabulary, vocabulary.presence(*ngrams), max_documents, max_paragraphs
    )

    generator = _ExampleGenerator(vocabulary, negatives, rng)
    weights, bias = _fit_softmax(
        *generator.draw([train_unknown, *families.values()]),
        len(vocabulary),
        len(statements) + 1,
    )
    holdout_features, holdout_labels = generator.draw(
        [holdout_unknown, *families.values()]
    )
    temperature, min_confidence = _calibrate(
        holdout_features.times(weights) + bias, holdout_labels
    )
    templates = tuple(
        vocabulary.presence(*_extract_ngrams(_build_templates(family)))
        for family in families.values()
    )
    weights = weights / temperature
    bias = bias / temperature
    return LicenseModel(
        tuple(families), vocabulary, weights, bias, min_confidence, templates
    )


def _sample_negative_paragraphs(
    docs: DataFrame,
    vocabulary: Vocabulary,
    templates: Presence,
    max_documents: int,
    max_paragraphs: int,
) -> list[np.ndarray]:
    """Return the term ids of sampled negative paragraphs. Only the ids are collected to the driver, never the text."""

    def extract_features(batch: pa.RecordBatch) -> Columns:
        return [
            to_list_array(
                *vocabulary.presence(
                    *_extract_ngrams(split_paragraphs(batch["text"])[0])
                )
            )
        ]

    terms_df = map_texts(
        sample_by_hash(select_id_and_text(docs), max_documents, ["doc_id"]),
        extract_features,
        "terms array<int>",
    )
    table = (
        terms_df.distinct().orderBy(F.xxhash64("terms")).limit(max_paragraphs).toArrow()
    )
    sample = Presence(*from_list_array(table["terms"].combine_chunks()))
    inverted_index = templates.transposed(len(vocabulary))
    template_sizes = np.diff(templates.bounds)

    def has_low_overlap(terms: np.ndarray) -> bool:
        overlap = np.bincount(
            np.concatenate([inverted_index.row(term) for term in terms]),
            minlength=len(template_sizes),
        )
        return (overlap / template_sizes).max() < 0.4

    paragraphs = map(sample.row, range(table.num_rows))
    return [
        np.zeros(0, np.int64),
        *(terms for terms in paragraphs if len(terms) and has_low_overlap(terms)),
    ]


@dataclass(frozen=True)
class _ExampleGenerator:
    """Generates training examples from templates, randomly masking a word or mixing in a corpus paragraph."""

    vocabulary: Vocabulary
    prose: list[np.ndarray]
    random: np.random.Generator

    def draw(self, families: Sequence[LicenseFamily]) -> tuple[Presence, np.ndarray]:
        """Generate features and labels. ``families`` lists the unknown class first, then each known family."""
        positives = [list(self._variants(family)) for family in families]
        # Use random, out-of-order template words as hard negatives.
        words = sorted(
            {
                word
                for family in families
                for statement in _render_statements(family)
                for word in statement.split()
            }
        )
        hard_negatives = [
            " x ".join(self.random.choice(words, size))
            for size in self.random.integers(1, 12, 1_500)
        ]
        # Statements that neither name a license nor mention licensing are also negatives.
        hard_negatives += [
            template.format("x")
            for template in STATEMENT_TEMPLATES
            if "licen" not in template.lower()
        ] * 40
        rows = list(self.prose)
        labels = [_NONE] * len(self.prose)
        for label, paragraphs in enumerate([hard_negatives, *positives]):
            features = self.vocabulary.presence(*_extract_ngrams(paragraphs))
            for i in range(len(paragraphs)):
                context_terms = self.prose[
                    (
                        self.random.integers(len(self.prose))
                        if self.random.random() < 0.3
                        else 0
                    )
                ]
                rows.append(np.union1d(features.row(i), context_terms))
                labels.append(label)
        return Presence(
            np.concatenate(rows), sizes_to_offsets(list(map(len, rows)))
        ), np.array(labels)

    def _variants(self, family: LicenseFamily) -> Iterator[str]:
        for i in range(EXAMPLES_PER_CLASS):
            is_notice = family.notices and (not family.names or i % 5 == 0)
            words = self.random.choice(
                family.notices if is_notice else STATEMENT_TEMPLATES
            ).split()
            if len(words) > 3 and self.random.random() < 0.4:
                mask_index = self.random.integers(len(words))
                words[mask_index] = (
                    words[mask_index] if "{}" in words[mask_index] else "x"
                )
            yield (
                " ".join(words)
                if is_notice
                else " ".join(words).format(self.random.choice(family.names))
            )


def _fit_softmax(
    features: Presence, labels: np.ndarray, num_features: int, num_classes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a multinomial logistic regression with light L2 regularization and return its weights and bias."""
    features_t = features.transposed(num_features)
    one_hot = np.eye(num_classes, dtype=np.float32)[labels]

    def compute_gradient(params: np.ndarray) -> np.ndarray:
        errors = (_softmax(features.times(params[:-1]) + params[-1]) - one_hot) / len(
            labels
        )
        return np.vstack(
            [features_t.times(errors) + 5e-5 * params[:-1], errors.sum(axis=0)]
        )

    params = minimize_adam(
        compute_gradient,
        np.zeros((num_features + 1, num_classes), np.float32),
        steps=120,
        rate=0.2,
    )
    return params[:-1], params[-1]


def _calibrate(logits: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Return the temperature that minimizes held-out log loss, and the confidence threshold.

    The threshold is the 95th percentile of family confidence on unseen licenses, clipped to [0.5, 0.9].
    """

    def log_loss(temperature: float) -> float:
        return -np.log(
            _softmax(logits / temperature)[np.arange(len(labels)), labels] + 1e-12
        ).mean()

    temperature = float(min(np.geomspace(0.5, 4, 19), key=log_loss))
    unseen_confidence = _softmax(logits[labels == _UNKNOWN] / temperature)[
        :, _FIRST_FAMILY:
    ].max(axis=1)
    return temperature, float(np.clip(np.quantile(unseen_confidence, 0.95), 0.5, 0.9))


def scan_licenses(docs: DataFrame, model: LicenseModel) -> DataFrame:
    """Scan every paragraph for licenses and return one row per input row, including duplicates.

    ``licenses`` lists the confirmed families sorted by name. ``license`` and ``probability`` come from the
    most probable confirmed finding, with ties going to the earliest. If there are findings but none is
    confirmed, ``license`` is ``unknown``. If there are no findings, as for null or empty text, both are
    null. ``findings`` contains all findings, confirmed or not.
    """

    def get_top_finding(findings: Column) -> Column:
        ranked = F.transform(
            findings,
            lambda finding: F.struct(-finding["probability"], finding.alias("finding")),
        )
        return F.array_min(ranked)["finding"]

    confirmed = F.filter(
        "findings", lambda finding: finding["template_match"] >= MIN_TEMPLATE_MATCH
    )
    best = get_top_finding(confirmed)
    fallback = get_top_finding(F.col("findings"))
    findings_df = select_id_and_text(docs).select(
        "doc_id", model.findings().alias("findings")
    )
    return findings_df.select(
        "doc_id",
        F.coalesce(best["family"], F.when(F.size("findings") > 0, UNKNOWN)).alias(
            "license"
        ),
        F.coalesce(best["probability"], fallback["probability"]).alias("probability"),
        F.array_sort(F.array_distinct(confirmed["family"])).alias("licenses"),
        "findings",
    )
