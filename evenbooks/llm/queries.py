"""Queries that run each operator on a folder's full ``documents`` or ``embeddings`` table with production settings.

Queries that fit a model hold out one fold of documents from training and flag it, so the output
shows how well the model performs on unseen texts.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evenbooks.llm.byte_pairs import BytePairCodec
from evenbooks.llm.collision_search import nearest_by_cosine
from evenbooks.llm.impact_search import top_inner_products
from evenbooks.llm.language_id import fit_language_model, identify_languages
from evenbooks.llm.licenses import fit_license_model, scan_licenses
from evenbooks.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from evenbooks.llm.packing import chunk_documents, pack_pieces
from evenbooks.llm.perplexity import score_texts
from evenbooks.llm.pitman_yor import fit_pitman_yor
from evenbooks.llm.token_store import write_token_store
from evenbooks.llm.tokenizing import DocumentTokenizer, resolve_vocabulary_path
from evenbooks.llm.toxicity import fit_toxicity_model, score_toxicity
from evenbooks.sources.scratch import create_scratch_folder

TOKENIZER_FILE = "byte_bpe_50k.json"
RANK_FILE = "byte_bpe_50k.tiktoken"
EOS_TOKEN_ID = 2
SEQUENCE_LENGTH = 1024


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_default_tokenizer(spark: SparkSession) -> DocumentTokenizer:
    return DocumentTokenizer(
        spark, resolve_vocabulary_path(TOKENIZER_FILE), EOS_TOKEN_ID
    )


def _in_fold(fold: int, num_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold`` out of ``num_folds``. A null id belongs to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model trained on two thirds of the documents."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, 3)
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store, fetch each through the index, and return its position and checksum."""
    docs = read_table(spark, data_dir, "documents")
    store = write_token_store(
        docs, create_scratch_folder(spark, "tokens"), load_default_tokenizer(spark)
    )
    return store.fetch(store.keys(spark)).select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses each document declares and the paragraphs that declare them."""
    docs = read_table(spark, data_dir, "documents")
    return scan_licenses(docs, fit_license_model(docs))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the training sequences, with a checksum instead of its token ids."""
    chunks = chunk_documents(
        read_table(spark, data_dir, "documents"),
        load_default_tokenizer(spark),
        SEQUENCE_LENGTH,
    )
    return pack_pieces(
        chunks.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids"),
        SEQUENCE_LENGTH,
    )


def highest_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact top 10 rows by integer inner product for every vector whose id is a multiple of 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    return top_inner_products(
        vectors.filter("vec_id % 100 = 0"), vectors, k=10, scale=1024
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity with a model trained on three quarters of the documents."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, 4)
    model = fit_toxicity_model(
        docs.filter(~held_out), read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents by 4-word shingles and flag the one to keep in each group."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), SimilarityConfig(words=4)
    ).drop("text_sha256")


def cosine_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five approximate nearest neighbors, found by LSH, for every vector whose id is a multiple of 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_by_cosine(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def document_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a Pitman-Yor model trained on six sevenths of them, alongside a unigram baseline."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, 7)
    model = fit_pitman_yor(docs.filter(~held_out))
    train_tokens = F.lit(model.tokens).cast("bigint").alias("train_tokens")
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, and return digests of its token ids and decoded bytes."""
    codec = BytePairCodec(spark, resolve_vocabulary_path(RANK_FILE))
    return codec.encode(
        read_table(spark, data_dir, "documents"), with_decoded=True
    ).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
