"""Test best-fit bin packing, the bin count lower bound and exchanges between partitions."""

import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import CONFLICTING_COLUMNS, with_conflicting_columns
from tests.support.compare import assert_rows_equal
from tests.support.rows import table
from tillhouse.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    bin_count_lower_bound,
    pack_documents,
    pack_pieces,
)
from tillhouse.llm.tokenization import TOKEN_DTYPE

TOKENIZED_SCHEMA = "doc_id bigint, token_ids binary"


def optimal_bin_count(lengths: list[int], capacity: int) -> int:
    packings = {()}
    for length in lengths:
        packings_with_empty_bin = (loads + (0,) for loads in packings)
        packings = {
            tuple(
                sorted(
                    filter(
                        None,
                        (*loads[:bin_index], load + length, *loads[bin_index + 1 :]),
                    )
                )
            )
            for loads in packings_with_empty_bin
            for bin_index, load in enumerate(loads)
            if load + length <= capacity
        }
    return min(map(len, packings))


def validate_and_count_sequences(packed_rows: list, capacity: int) -> int:
    """Assert that every sequence is contiguous and within capacity, and return the number of sequences."""
    end_offsets = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == end_offsets[row.sequence_id]
        end_offsets[row.sequence_id] += row.length
    assert max(end_offsets.values()) <= capacity
    return len(end_offsets)


@settings(deadline=None)
@given(st.lists(st.integers(1, 20), min_size=1, max_size=8), st.sampled_from([20, 21]))
def test_lower_bound_holds_and_best_fit_selects_tightest_bin(lengths, capacity):
    loads = []
    for length in sorted(lengths, reverse=True):
        best_fit_load = max(
            (load for load in loads if load + length <= capacity), default=0
        )
        loads = [*loads, 0]
        loads[loads.index(best_fit_load)] += length
    bin_ids, _ = best_fit_decreasing(np.array(lengths), capacity)
    assert sorted(filter(None, np.bincount(bin_ids, lengths))) == sorted(
        filter(None, loads)
    )
    assert (
        -(-sum(lengths) // capacity)
        <= bin_count_lower_bound(np.array(lengths), capacity)
        <= optimal_bin_count(lengths, capacity)
    )


@pytest.mark.parametrize(
    ("lengths", "bins"), [([51] * 10, 10), ([34] * 10, 5), ([70] * 4 + [40] * 4, 6)]
)
def test_lower_bound_is_tighter_than_total_size_bound(lengths, bins):
    assert bin_count_lower_bound(np.array(lengths), 100) == bins


def test_splits_only_oversized_documents_and_preserves_all_tokens(spark):
    def make_ids(start: int, end: int) -> bytes:
        return np.arange(start, end, dtype=TOKEN_DTYPE).tobytes()

    rows = [
        (1, make_ids(0, 19)),
        (2, make_ids(20, 28)),
        (None, make_ids(30, 35)),
        (3, make_ids(40, 44)),
        (3, make_ids(40, 44)),
    ]
    rows += [(4, b""), (5, None)]
    packed_df = pack_documents(
        with_conflicting_columns(table(spark, TOKENIZED_SCHEMA, rows), "piece"),
        capacity=8,
    )
    assert validate_and_count_sequences(packed_df.collect(), 8) == 5
    assert_rows_equal(
        packed_df.select("doc_id", "piece", "start", "length"),
        [
            (1, 0, 0, 8),
            (1, 1, 8, 8),
            (1, 2, 16, 3),
            (2, 0, 0, 8),
            (None, 0, 0, 5),
            (3, 0, 0, 4),
            (3, 0, 0, 4),
        ],
    )
    single_piece_rows = [
        (make_ids(0, 8), [1], [8]),
        (make_ids(8, 16), [1], [8]),
        (make_ids(20, 28), [2], [8]),
    ]
    multi_piece_rows = [
        (make_ids(30, 35) + make_ids(16, 19), [None, 1], [5, 3]),
        (make_ids(40, 44) * 2, [3, 3], [4, 4]),
    ]
    assert_rows_equal(
        assemble_sequences(packed_df).drop("sequence_id"),
        single_piece_rows + multi_piece_rows,
    )


def test_exchanges_between_partitions_above_lower_bound_reduce_sequence_count(spark):
    rng = random.Random(5)
    pieces = table(spark, "length int", [(rng.randint(15, 60),) for _ in range(3000)])
    baseline_rows, exchanged_rows = (
        pack_pieces(pieces, 100, 30, exchanges).collect() for exchanges in (0, 2)
    )
    assert len(baseline_rows) == len(exchanged_rows) == 3000
    assert validate_and_count_sequences(
        exchanged_rows, 100
    ) < validate_and_count_sequences(baseline_rows, 100)


def test_preserves_extra_columns_and_rejects_oversized_pieces(spark):
    pieces = (
        with_conflicting_columns(spark.range(1, 4))
        .drop("length")
        .withColumnRenamed("id", "length")
    )
    packed_rows = pack_pieces(pieces, 3).collect()
    assert validate_and_count_sequences(packed_rows, 3) == 2
    assert {
        row[name]
        for row in packed_rows
        for name in set(CONFLICTING_COLUMNS) - {"length", "offset"}
    } == {"kept"}
    with pytest.raises(Exception, match="length from 1 to 2"):
        pack_pieces(pieces, 2)


def test_empty_input_returns_no_rows(spark):
    assert pack_documents(table(spark, TOKENIZED_SCHEMA, [])).collect() == []
