"""Preprocessing pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. The
first three return the columns of ``documents``. This module is part of ``evenbooks.llm``.

Spark reads the Arrow batch size at execution time, so a stage whose result passes text to Python
leaves the session configured for small batches. :func:`run` restores the previous setting on exit.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenbooks.llm.language_id import fit_language_model, filter_by_language
from evenbooks.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from evenbooks.llm.packing import chunk_documents, pack_pieces
from evenbooks.llm.queries import SEQUENCE_LENGTH, read_table, load_default_tokenizer
from evenbooks.llm.tasks import SMALL_BATCH_CONF, use_small_batches
from evenbooks.llm.toxicity import drop_toxic, fit_toxicity_model
from evenbooks.session import configured
from evenbooks.sources.scratch import materialize_with_cleanup, drop_working_tables


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on the documents marked toxic in ``labels``, and drop the documents it flags."""
    use_small_batches(spark)
    return drop_toxic(
        docs, fit_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_unknown_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on ``lang``, and drop documents with no letters or in an unknown language."""
    use_small_batches(spark)
    return filter_by_language(docs, fit_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each cluster of near-duplicates."""
    return drop_near_duplicates(docs, SimilarityConfig(words=5, percent=80))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids, their checksum, and its sequence and offset."""
    use_small_batches(spark)
    chunks = chunk_documents(docs, load_default_tokenizer(spark), SEQUENCE_LENGTH)
    return pack_pieces(
        chunks.withColumn("ids_crc32", F.crc32("token_ids")), SEQUENCE_LENGTH
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("language_id", remove_unknown_languages),
    ("near_duplicates", remove_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output as Parquet and then deleting the previous one."""
    docs = read_table(spark, sf_dir, "documents")
    with configured(spark, SMALL_BATCH_CONF):
        for _, stage in STAGES:
            previous_docs, docs = docs, materialize_with_cleanup(
                spark, partial(stage, spark, docs, sf_dir)
            )
            drop_working_tables(previous_docs)
    return docs
