"""Tests for splitting documents into pieces and packing the pieces into sequences."""

import bisect
import itertools
import zlib
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_ROWS, library_ids, packed, reference_pieces
from tests.support import collect_sorted_rows
from vitalgrid.llm import jobs
from vitalgrid.llm.jobs import BYTE_VOCABULARY
from vitalgrid.llm.packing import assemble_sequences, split_documents, pack_pieces
from vitalgrid.llm.packing_plan import (
    pack_best_fit_decreasing,
    build_linear_groups,
    plan_sequences,
)
from vitalgrid.llm.tokenizing import resolve_vocabulary_path


def reference_best_fit(lengths, capacity) -> list[int]:
    """Return the remaining capacity of each sequence after best-fit decreasing packing."""
    remaining = []
    for length in sorted(lengths, reverse=True):
        index = bisect.bisect_left(remaining, length)
        bisect.insort(
            remaining,
            (remaining.pop(index) if index < len(remaining) else capacity) - length,
        )
    return remaining


def count_valid_sequences(layout, capacity) -> int:
    rows = collect_sorted_rows(layout, "sequence_id", "offset", "length")
    for expected_id, (sequence_id, pieces) in enumerate(
        itertools.groupby(rows, key=lambda row: row[0])
    ):
        _, offsets, lengths = zip(*pieces)
        assert sequence_id == expected_id and sum(lengths) <= capacity
        assert list(offsets) == list(itertools.accumulate(lengths[:-1], initial=0))
    return len({row[0] for row in rows})


def test_linear_groups_have_equal_cardinality_and_round_up():
    groups = build_linear_groups({90: 1, 80: 3, 70: 1, 60: 4}, 3)
    assert {size: list(members) for size, members in groups.items()} == {
        90: [(90, 1), (80, 2)],
        80: [(80, 1), (70, 1), (60, 1)],
        60: [(60, 3)],
    }


@given(st.lists(st.integers(1, 40), max_size=200))
def test_histogram_best_fit_matches_reference(lengths):
    remaining = [
        batch.free
        for batch in pack_best_fit_decreasing([], Counter(lengths), 40)
        for _ in range(batch.sequences)
    ]
    assert remaining == reference_best_fit(lengths, 40)


@settings(deadline=None, max_examples=300)
@given(
    st.dictionaries(st.integers(1, 100), st.integers(1, 9) | st.integers(1, 10**11)),
    st.integers(1, 40),
)
def test_plan_preserves_piece_counts_at_any_scale(histogram, num_groups):
    planned_counts = Counter()
    for batch in plan_sequences(histogram, 100, 0.2, num_groups):
        assert batch.sequences > 0 and batch.contents
        assert (
            0
            <= batch.free
            == 100 - sum(length * count for length, count in batch.contents)
        )
        for length, count in batch.contents:
            planned_counts[length] += count * batch.sequences
    assert planned_counts == histogram


def test_configurations_reach_optimum_when_best_fit_is_suboptimal():
    histogram = {51: 600, 27: 600, 26: 600, 23: 1200}
    assert len(reference_best_fit(Counter(histogram).elements(), 100)) == 1100
    assert (
        sum(batch.sequences for batch in plan_sequences(histogram, 100, 0.2, 10)) == 900
    )


def test_edge_case_documents_are_split_packed_and_assembled(odd_docs, any_size):
    layout = pack_pieces(
        split_documents(odd_docs, resolve_vocabulary_path(BYTE_VOCABULARY), 0, 512), 512
    )
    expected = Counter(
        (doc_id, piece, start, len(ids), packed(ids))
        for doc_id, text in EDGE_CASE_ROWS
        for piece, start, ids in reference_pieces(
            [*library_ids(BYTE_VOCABULARY, text), 0], 512
        )
    )
    assert (
        Counter(
            collect_sorted_rows(layout, "doc_id", "piece", "start", "length", "ids")
        )
        == expected
    )

    sequences = {row.sequence_id: row for row in assemble_sequences(layout).collect()}
    assert len(sequences) == count_valid_sequences(layout, 512)
    for piece in layout.collect():
        sequence = sequences[piece.sequence_id]
        assert (
            sequence.ids[4 * piece.offset : 4 * (piece.offset + piece.length)]
            == piece.ids
        )
        assert (piece.doc_id, piece.offset) in zip(sequence.doc_ids, sequence.offsets)


def test_packing_handles_skewed_lengths_and_conflicting_columns(spark, any_size):
    columns = [
        "id % 1000 AS doc_id",
        "0 AS piece",
        "if(id % 2 = 0, 7, id % 64 + 1) AS length",
    ]
    pieces = spark.range(3000).selectExpr(
        *columns, "id AS rank", "id AS turn", "id AS row", "-1 AS offset"
    )
    layout = pack_pieces(pieces, 64)
    assert collect_sorted_rows(
        layout.drop("sequence_id", "offset")
    ) == collect_sorted_rows(pieces.drop("offset"))
    lengths = [length for (length,) in collect_sorted_rows(pieces, "length")]
    assert count_valid_sequences(layout, 64) <= 1.01 * len(
        reference_best_fit(lengths, 64)
    )


def test_empty_input_returns_no_pieces(no_docs):
    assert (
        pack_pieces(
            split_documents(no_docs, resolve_vocabulary_path(BYTE_VOCABULARY), 0, 64),
            64,
        ).collect()
        == []
    )


@pytest.mark.parametrize("length", ["0", "65", "int(NULL)"])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="from 1 to 64"):
        pack_pieces(
            spark.range(1).selectExpr(
                "id AS doc_id", "0 AS piece", f"{length} AS length"
            ),
            64,
        )


def test_corpus_packing_is_close_to_lower_bound(spark, corpus_dir, corpus_texts):
    layout = jobs.packed_sequences(spark, corpus_dir)
    expected = [
        (doc_id, piece, start, len(ids), zlib.crc32(packed(ids)))
        for doc_id, text in sorted(corpus_texts.items())
        for piece, start, ids in reference_pieces(
            [*library_ids(BYTE_VOCABULARY, text), 0], 2048
        )
    ]
    assert (
        collect_sorted_rows(layout, "doc_id", "piece", "start", "length", "ids_crc32")
        == expected
    )
    assert (
        count_valid_sequences(layout, 2048)
        <= 1.005 * sum(row[3] for row in expected) / 2048 + 1
    )
