import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra import numpy as arrays

from evenbooks.llm.collision_search import CollisionIndex, nearest_by_cosine
from evenbooks.llm.impact_search import ImpactIndex, top_inner_products
from evenbooks.llm.queries import cosine_neighbours, highest_inner_products, read_table
from evenbooks.session import create_local_df
from tests.llm.corpus import run_sql, add_conflicting_columns
from tests.support.compare import assert_same_rows, rows

INVALID_VECTORS = [
    (90, None),
    (91, [1.0, None]),
    (92, [math.nan, 1.0]),
    (93, [-math.inf, 1.0]),
    (None, [1.0, 1.0]),
]


def make_vectors_df(spark, input_rows):
    return add_conflicting_columns(
        create_local_df(spark, input_rows, "vec_id bigint, embedding array<double>")
    )


def brute_force_top_k(table, query_ids, k, score_fn):
    for query_id in query_ids:
        scored = sorted(
            (-score_fn(table[query_id], vector), vec_id)
            for vec_id, vector in table.items()
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scored[:k], 1)
        )


def integer_product(one, other):
    return sum(math.floor(1024 * x) * math.floor(1024 * y) for x, y in zip(one, other))


def cosine(one, other):
    return (
        sum(x * y for x, y in zip(one, other)) / math.hypot(*one) / math.hypot(*other)
    )


@settings(max_examples=300, deadline=None)
@given(
    arrays.arrays(
        "i8",
        arrays.array_shapes(min_dims=2, max_dims=2, max_side=30),
        elements=st.integers(-500, 500),
    )
)
def test_impact_index_is_exact_with_ties_and_negative_scores(matrix):
    expected = sorted(range(1, len(matrix)), key=lambda row: -matrix[row] @ matrix[0])[
        :3
    ]
    assert ImpactIndex(matrix).search(matrix[0], 3, skip=0)[0].tolist() == expected


def test_both_indexes_avoid_full_scans():
    matrix = np.random.default_rng(0).standard_normal((5_000, 64))
    impact_index = ImpactIndex((matrix**3 * 100).astype(np.int64))
    collision_index = CollisionIndex(matrix, 128, 0.02, 1)
    for row in range(10):
        impact_index.search(impact_index.matrix[row], 10, row)
        collision_index.search(matrix[row], 5, row)
    assert impact_index.postings_read < 0.6 * 10 * matrix.size
    assert collision_index.rows_verified < 0.3 * 10 * len(matrix)


def test_searches_across_many_blocks_with_duplicate_vectors(spark, monkeypatch):
    monkeypatch.setattr("evenbooks.llm.vector_blocks.VALUES_PER_BLOCK", 64 * 100)
    monkeypatch.setattr("evenbooks.llm.vector_blocks.MAX_QUERIES_PER_BLOCK", 25)
    random_vectors = np.random.default_rng(0).standard_normal((450, 12)).tolist()
    table = {n: random_vectors[n if n % 3 else 0] for n in range(450)}
    vectors_df = make_vectors_df(spark, table.items())
    query_ids = range(0, 450, 10)
    queries_df = vectors_df.filter("vec_id % 10 = 0")
    assert sorted(rows(top_inner_products(queries_df, vectors_df))) == list(
        brute_force_top_k(table, query_ids, 10, integer_product)
    )
    actual = sorted(rows(nearest_by_cosine(queries_df, vectors_df)))
    expected = list(brute_force_top_k(table, query_ids, 5, cosine))
    assert len(
        {row[::2] for row in actual} & {row[::2] for row in expected}
    ) >= 0.95 * len(expected)
    assert [row.vec_id for row in actual[:5]] == [3, 6, 9, 12, 15]
    assert all(
        abs(row.score - cosine(table[row.query_id], table[row.vec_id])) < 1e-14
        for row in actual
    )


def test_exact_search_handles_edge_case_vectors(spark):
    table = {1: [1.0, -2.0], 2: [0.0, 0.0], 3: [], 4: [0.5], 5: [1e6, 1.0, 3.0]}
    vectors_df = make_vectors_df(
        spark,
        [*table.items(), (1, [1.0, -2.0]), (4, [9.0]), (94, [1e300]), *INVALID_VECTORS],
    )
    assert sorted(rows(top_inner_products(vectors_df, vectors_df))) == list(
        brute_force_top_k(table, table, 10, integer_product)
    )


def test_approximate_search_handles_edge_case_vectors(spark):
    table = {1: [1.0, 0.0], 2: [-1.0, 0.0], 3: [3.0, 4.0], 4: [1.0, 2.0, 2.0]}
    input_vectors = {
        **table,
        3: [3e300, 4e300],
        4: [1e-300, 2e-300, 2e-300],
        5: [0.0, -0.0],
        6: [],
    }
    vectors_df = make_vectors_df(
        spark, [*input_vectors.items(), (1, [1.0, 0.0]), *INVALID_VECTORS]
    )
    assert_same_rows(
        nearest_by_cosine(vectors_df, vectors_df),
        list(brute_force_top_k(table, table, 5, cosine)),
    )


@pytest.mark.parametrize("search", [top_inner_products, nearest_by_cosine])
@pytest.mark.parametrize("given_rows", [[], [(1, [1.0])]])
def test_returns_no_neighbours_for_empty_or_single_row_input(spark, search, given_rows):
    assert not rows(
        search(make_vectors_df(spark, given_rows), make_vectors_df(spark, given_rows))
    )


def test_exact_search_matches_reference_sql(spark, data_dirs):
    actual = highest_inner_products(spark, data_dirs["small"]).toArrow()
    expected = run_sql(data_dirs["small"], "highest_inner_products")
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


def test_approximate_search_recall_on_embeddings(spark, data_dirs):
    table = dict(
        rows(
            read_table(spark, data_dirs["medium"], "embeddings").select(
                "vec_id", "embedding"
            )
        )
    )
    expected = {
        row[::2]
        for row in brute_force_top_k(
            table, [n for n in table if n % 50 == 0], 5, cosine
        )
    }
    actual = {row[::2] for row in rows(cosine_neighbours(spark, data_dirs["medium"]))}
    assert len(actual & expected) >= 0.9 * len(expected)
