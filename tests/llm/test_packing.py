"""Test that sequence packing preserves all tokens, places them contiguously and keeps padding low."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from epitherm.llm.cutting_stock import plan_patterns, solve_relaxation
from epitherm.llm.packing import (
    PackingLayout,
    assemble_sequences,
    pack_documents,
    place_pieces,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    texts_by_id,
    make_documents_df,
    prose,
    collect_sorted_rows,
)


def get_contiguous_end(spans: list[tuple[int, int]]) -> int:
    """Assert that the ``(start, length)`` spans are contiguous from 0 and return their end offset."""
    position = 0
    for start, length in sorted(spans):
        assert start == position and length > 0
        position += length
    return position


def test_column_generation_finds_the_optimum_of_a_textbook_problem():
    sizes = np.array([14, 31, 36, 45])
    demand = np.array([211.0, 395, 610, 97])
    columns, repeats = solve_relaxation(sizes, demand, 100)
    assert repeats.sum() == pytest.approx(
        452.25
    ) and repeats @ columns == pytest.approx(demand)


def test_patterns_beat_first_fit_decreasing_and_scale_to_large_counts():
    # First-fit decreasing needs eleven sequences where nine suffice.
    scale = 10**9
    patterns = plan_patterns(
        {51: 6 * scale, 27: 6 * scale, 26: 6 * scale, 23: 12 * scale}, 100
    )
    assert sum(pattern.repeats for pattern in patterns) <= 9 * scale + 1


def test_realistic_lengths_pack_with_low_padding_without_splitting():
    rng = random.Random(0)
    histogram = Counter(
        int(rng.lognormvariate(6.5, 1)) % 2048 + 1 for _ in range(50_000)
    )
    num_sequences = sum(pattern.repeats for pattern in plan_patterns(histogram, 2048))
    assert sum(histogram.elements()) / (2048 * num_sequences) > 0.98


@given(
    st.dictionaries(st.integers(1, 200), st.integers(1, 40), max_size=12),
    st.sampled_from([0, 6, 200]),
)
def test_every_token_is_placed_exactly_once(histogram, max_gap):
    layout = PackingLayout(plan_patterns(histogram, 200), 200, max_gap)
    sequences = defaultdict(list)
    for length, count in histogram.items():
        for rank in range(count):
            parts = list(layout.place(length, rank))
            assert get_contiguous_end([part[:2] for part in parts]) == length and (
                max_gap < 200 or len(parts) == 1
            )
            for _, size, sequence_id, offset in parts:
                sequences[sequence_id].append((offset, size))
    gaps = [200 - get_contiguous_end(sequences[i]) for i in range(len(sequences))]
    assert (
        all(0 <= gap < 200 for gap in gaps)
        and sum(gap for gap in gaps if gap > max_gap) < 200
    )


def test_documents_round_trip_through_packed_sequences(spark, byte_bpe, plain_ids):
    rows = [*EDGE_CASE_ROWS, *((n, prose(n % 3 and n, 45)) for n in range(90))]
    pieces = pack_documents(
        make_documents_df(spark, rows), byte_bpe, end_id=1, capacity=256
    )
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(pieces, pad_id=0, capacity=256).collect()
    }
    restored = defaultdict(list)
    spans = defaultdict(list)
    for doc_id, start, length, sequence_id, offset, *_ in collect_sorted_rows(pieces):
        assert (
            start == len(restored[doc_id]) and doc_id in sequences[sequence_id].doc_ids
        )
        restored[doc_id] += sequences[sequence_id].input_ids[offset : offset + length]
        spans[sequence_id].append((offset, length))
    assert restored == {
        doc_id: [*plain_ids(byte_bpe, text), 1]
        for doc_id, text in texts_by_id(rows).items()
    }
    for row in sequences.values():
        assert row.n_tokens == get_contiguous_end(spans[row.sequence_id]) <= 256
        assert row.input_ids[row.n_tokens :] == [0] * (
            0 if row.n_tokens.bit_count() == 1 else 256 - row.n_tokens
        )
    assert sum(map(len, restored.values())) > 0.99 * 256 * len(sequences)


def test_sequence_with_power_of_two_length_is_not_padded(spark, byte_bpe):
    pieces = pack_documents(
        make_documents_df(spark, [(n, None) for n in range(4)]), byte_bpe, end_id=1
    )
    assert collect_sorted_rows(assemble_sequences(pieces, pad_id=0), "input_ids") == [
        ([1, 1, 1, 1],)
    ]


def test_packing_is_independent_of_partition_count(spark, settings):
    def collect_placements(partitions: int) -> list[tuple]:
        settings("spark.sql.shuffle.partitions", str(partitions))
        ids = spark.range(3_000, numPartitions=partitions % 7)
        return collect_sorted_rows(
            place_pieces(
                ids.selectExpr(
                    "id AS doc_id", "IF(id % 3 = 0, 20, id % 150) AS doc_tokens"
                ),
                64,
            )
        )

    assert collect_placements(3) == collect_placements(211)
