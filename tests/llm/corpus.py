"""Small test corpora. All texts and words are synthetic."""

import random

import duckdb
import pyarrow as pa
from pyspark.sql import functions as F

from evenbooks.session import create_local_df
from evenbooks.sql_definitions import load_definition

# Edge cases for text splitting and encoding.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "word",
    "12 345 !?",
    "It's  DON'T\r\n\r\n  we'll\u00a0 \u2003 go\u3000,  ",
    "ÀÉ Straße İ 😀👍🏽 漢字。かな、 a\u0301, \x00 \x1c x",
    "before <|endoftext|> after",
    "x" * 5_000,
]
# Characters that exercise the split pattern's match boundaries.
EDGE_CASE_CHARS = "astl'1.,! \t\n\r\x1c\x85\xa0\u180e\u2003\u3000é×²д漢\u0301😀"
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "score",
    "id",
    "length",
    "piece",
    "offset",
    "node",
    "kept",
    "count",
    "row",
    "rank",
    "vector",
    "_row",
)


def prose(seed, num_words, syllables=("ka", "lo", "mi", "nu", "pe", "ra", "si", "to")):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def add_conflicting_columns(df):
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("theirs")))


def documents(spark, rows, extra_schema=""):
    """Create a DataFrame of id, text and any extra columns, plus columns that collide with internal names."""
    return add_conflicting_columns(
        create_local_df(spark, rows, f"doc_id bigint, text string{extra_schema}")
    )


def run_sql(data_dir, name):
    with duckdb.connect(config={"threads": 2}) as conn:
        for table in ("documents", "embeddings"):
            conn.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        return pa.table(conn.sql(load_definition(name)))
