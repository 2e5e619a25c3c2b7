"""Test the cutting-stock planner and verify that sequence packing is lossless."""

from __future__ import annotations

import itertools
import math
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stayline.llm.cutting_stock import price_patterns, plan_patterns, solve_relaxation
from stayline.llm.packing import assemble_sequences, pack_documents
from stayline.llm.queries import PACKING_TOKENIZER, packing_layout
from stayline.llm.vocabulary import resolve_tokenizer_path
from tests.llm.corpora import documents, edge_case_rows, read_rows


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path(PACKING_TOKENIZER)


def assert_valid_packing(pieces, rows, tokenizer_path, capacity):
    """Assert that every token is in exactly one piece, sequences have no gaps, and padding is at most 2%."""
    tokenizer = Tokenizer.from_file(tokenizer_path)
    encoded = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0])
        for doc_id, text in rows
    ]
    packed_tokens, seq_lengths = Counter(), Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert (
            piece.offset == seq_lengths[piece.sequence_id]
            and 0 < piece.length <= capacity - piece.offset
        )
        seq_lengths[piece.sequence_id] += piece.length
        candidates = (
            ids
            for doc_id, ids in encoded
            if (doc_id, len(ids)) == (piece.doc_id, piece.doc_tokens)
        )
        spans = (
            np.array(ids[piece.start : piece.start + piece.length], "<u4")
            for ids in candidates
        )
        span = next(span for span in spans if zlib.crc32(span) == piece.ids_crc32)
        assert "ids" not in piece or piece.ids == span.tobytes()
        packed_tokens.update(
            (piece.doc_id, *entry) for entry in enumerate(span.tolist(), piece.start)
        )
    assert packed_tokens == Counter(
        (doc_id, *entry) for doc_id, ids in encoded for entry in enumerate(ids)
    )
    assert sorted(seq_lengths) == list(range(len(seq_lengths))) and len(
        seq_lengths
    ) <= math.ceil(1.02 * packed_tokens.total() / capacity)


def test_lp_relaxation_reaches_known_optimum():
    # Chvatal's paper-roll cutting-stock example: the LP optimum is 452.25 rolls of width 100.
    pattern_counts = solve_relaxation(
        {45: 97, 36: 610, 31: 395, 14: 211}, 100, cut_cost=5
    )
    assert sum(pattern_counts.values()) == pytest.approx(452.25, abs=1e-3)


def test_knapsack_pricing_finds_best_pattern_for_each_length():
    lengths = np.array([3, 4, 7, 9])
    prices = np.array([0.2, -0.1, 0.55, 0.7])
    feasible = [
        np.array(c)
        for c in itertools.product(range(6), repeat=4)
        if np.dot(c, lengths) <= 16
    ]
    for indices in price_patterns(lengths, prices, 16):
        assert lengths[indices].sum() <= 16
        assert prices[indices].sum() == pytest.approx(
            max(counts @ prices for counts in feasible if counts[indices[0]])
        )


@settings(deadline=None, max_examples=40)
@given(st.dictionaries(st.integers(1, 32), st.integers(1, 5) | st.integers(1, 10**11)))
def test_plan_matches_length_histogram_exactly(histogram):
    pattern_counts, allocated = plan_patterns(histogram, 32, 0.05)
    for pattern, count in pattern_counts.items():
        assert sum(pattern) <= 32
        for length in pattern:
            allocated[length] += count
    assert allocated == Counter(histogram)


def test_pieces_that_fill_a_sequence_exactly_are_not_split():
    assert plan_patterns({700: 50, 300: 50, 12: 100}, 1024, 0.01) == (
        {(700, 300, 12, 12): 50},
        {},
    )


def test_edge_case_rows_round_trip(sliced, path):
    pieces_df = pack_documents(documents(sliced, edge_case_rows()), path, capacity=256)
    pieces = pieces_df.collect()
    assert_valid_packing(pieces, edge_case_rows(), path, 256)
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(pieces_df, capacity=256, pad_id=7).collect()
    }
    for piece in pieces:
        sequence = sequences[piece.sequence_id]
        assert (
            sequence.ids[4 * piece.offset :].startswith(piece.ids)
            and piece.offset in sequence.offsets
        )
    for sequence in sequences.values():
        padding = 0 if sequence.n_tokens.bit_count() == 1 else 256 - sequence.n_tokens
        assert (
            np.frombuffer(sequence.ids, "<u4")[sequence.n_tokens :].tolist()
            == [7] * padding
        )


def test_splits_equal_length_documents_to_avoid_excess_padding(sliced, path):
    rows = [(i % 7, " the" * 39) for i in range(200)]
    assert_valid_packing(
        pack_documents(documents(sliced, rows), path, capacity=64).collect(),
        rows,
        path,
        64,
    )


def test_handles_empty_input(spark, path):
    assert pack_documents(documents(spark, []), path).collect() == []


def test_packing_layout_is_valid(spark, small_dir, path):
    assert_valid_packing(
        packing_layout(spark, small_dir).collect(), read_rows(small_dir), path, 1024
    )
