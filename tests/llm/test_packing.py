import math
from collections import Counter
from itertools import accumulate, combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from evenbooks.llm.packing import (
    assemble_sequences,
    chunk_documents,
    fill_bins,
    pack_pieces,
    plan_bins,
)
from evenbooks.llm.queries import packed_pieces
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose
from tests.support.brute_force import groups
from tests.support.compare import rows

LENGTHS = st.lists(st.integers(1, 20), max_size=10)


def group_by_sequence(pieces, capacity):
    """Group pieces by sequence, asserting that each group is contiguous and fits within ``capacity``."""
    pieces_by_sequence = groups(
        sorted(pieces, key=lambda piece: piece.offset),
        lambda piece: (piece.sequence_id,),
    )
    for group in pieces_by_sequence.values():
        *offsets, end = accumulate((piece.length for piece in group), initial=0)
        assert [piece.offset for piece in group] == offsets and end <= capacity
    return pieces_by_sequence


@settings(deadline=None)
@given(LENGTHS)
def test_each_bin_uses_best_fitting_subset_of_remaining_lengths(lengths):
    for pattern, num_bins in fill_bins(Counter(lengths), 20):
        for _ in range(num_bins):
            subset_sums = {
                sum(subset)
                for size in range(len(lengths) + 1)
                for subset in combinations(lengths, size)
            }
            assert sum(pattern.elements()) == max(
                total for total in subset_sums if total <= 20
            )
            for length in pattern.elements():
                lengths.remove(length)
    assert not lengths


@settings(deadline=None)
@given(LENGTHS, st.integers(0, 2))
def test_seeded_plans_assign_each_piece_exactly_once(lengths, seeds):
    plan = fill_bins(Counter(lengths), 20, seeds)
    assert all(sum(pattern.elements()) <= 20 for pattern, _ in plan)
    assert sorted(
        length
        for pattern, num_bins in plan
        for length in list(pattern.elements()) * num_bins
    ) == sorted(lengths)


def test_plan_beats_best_fit_decreasing_and_scales_to_billions_of_pieces():
    assert plan_bins({4: 2 * 10**9, 3: 4 * 10**9}, 10) == [({4: 1, 3: 2}, 2 * 10**9)]


def test_packing_preserves_all_document_tokens(spark, tokenizer, library_ids):
    boundary_texts = [" a" * size for size in (31, 32, 63)]
    input_rows = [
        *enumerate([*EDGE_CASE_TEXTS, *boundary_texts, prose(0, 30_000)]),
        (None, "no id"),
        *[(50, "twice")] * 2,
    ]
    packed_df = pack_pieces(
        chunk_documents(documents(spark, input_rows), tokenizer, 32), 32
    )
    pieces, expected = rows(packed_df), []
    for doc_id, text in input_rows:
        ids = np.array(library_ids(text), "<u4")
        for piece_index, end in enumerate(sorted(range(len(ids), 0, -32))):
            expected.append(
                (
                    doc_id,
                    piece_index,
                    start := max(end - 32, 0),
                    end - start,
                    ids[start:end].tobytes(),
                )
            )
    assert Counter(piece[:5] for piece in pieces) == Counter(expected)
    expected_sequences = {
        key: b"".join(piece.token_ids for piece in group)
        for (key,), group in group_by_sequence(pieces, 32).items()
    }
    assert {
        row.sequence_id: row.token_ids for row in rows(assemble_sequences(packed_df))
    } == expected_sequences


def test_handles_skewed_lengths_and_preserves_extra_columns(spark):
    piece_exprs = ("id AS doc_id", "0 AS piece", "IF(id % 3 = 0, 4, 3) AS length")
    pieces_df = spark.range(30_000).selectExpr(
        *piece_exprs, "'old' AS offset", "'kept' AS rank", "'kept' AS _row"
    )
    packed_df = pack_pieces(pieces_df, 10)
    assert (
        len(
            group_by_sequence(
                rows(packed_df.filter("rank = 'kept' AND _row = 'kept'")), 10
            )
        )
        == 10_000
    )
    with pytest.raises(ValueError, match="10000 pieces"):
        pack_pieces(pieces_df, 3)


def test_handles_empty_input(spark, tokenizer):
    assert not rows(pack_pieces(chunk_documents(documents(spark, []), tokenizer, 8), 8))


def test_corpus_sequence_count_is_near_lower_bound(spark, data_dirs):
    pieces = rows(packed_pieces(spark, data_dirs["medium"]))
    assert len(group_by_sequence(pieces, 1024)) <= 1.005 * math.ceil(
        sum(piece.length for piece in pieces) / 1024
    )
