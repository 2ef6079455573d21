"""Test substring deduplication against a brute-force reference and suffix ordering against a plain sort."""

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from epitherm.llm import parcels, substring_dedup
from epitherm.llm.prefix_free_parse import suffix_order
from epitherm.llm.substring_dedup import remove_repeated_passages
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    texts_by_id,
    make_documents_df,
    apply_random_edits,
    prose,
    collect_sorted_rows,
)


def make_repetitive_rows() -> list[tuple]:
    passage = prose(1, 80)
    line = "a line that a third of all documents have in common, more or less"
    digits = "".join(f"{number:04d}" for number in range(25))
    texts = [
        *(
            f"{prose(seed, 25)} {passage} {prose(-seed - 50, seed)}"
            for seed in range(10, 16)
        ),
        *(
            f"{prose(seed, 20)}\n{line}\n{prose(seed % 7, 20)}"
            for seed in range(100, 160)
        ),
        *(apply_random_edits(prose(3, 300), seed, 6) for seed in range(6)),
        *[
            prose(4, 40),
            "short copy",
            "a" * 100,
            "a" * 101,
            "ab" * 3_000,
            "\x00" * 250,
            "é" * 77,
        ]
        * 2,
        *(f"<{digits}>", f"({digits})", f"[{digits[:99]}]", digits[:50], digits[50:]),
        *(
            prose(5, 30) * 3,
            "z" * 200_000,
            f"{prose(6, 20)} {'again ' * 90}{prose(7, 20)}",
            "again " * 17,
        ),
        EDGE_CASE_ROWS[-1][1][60_000:140_000],
    ]
    return [*EDGE_CASE_ROWS, *reversed(list(enumerate(texts)))]


@pytest.mark.parametrize("min_bytes, in_small_parts", [(100, False), (37, True)])
def test_removes_exactly_the_bytes_of_later_occurrences(
    spark, monkeypatch, min_bytes, in_small_parts
):
    rows = make_repetitive_rows()
    segments_per_shard = substring_dedup.SEGMENTS_PER_SHARD
    if in_small_parts:
        segments_per_shard = 50
        monkeypatch.setattr(parcels, "FAN_OUT", 64)
        monkeypatch.setattr(substring_dedup, "SHARD_LOAD_BYTES", 1)
    deduplicated_df = remove_repeated_passages(
        make_documents_df(spark, rows), min_bytes, segments_per_shard
    )
    assert collect_sorted_rows(
        deduplicated_df
    ) == brute_force.remove_duplicate_substrings(texts_by_id(rows), min_bytes)


@given(
    st.lists(
        st.sampled_from([b"\x00" * 5, b"ab", b"\xff", prose(1, 9).encode()]), min_size=1
    ),
    st.integers(1, 120),
)
def test_suffix_order_matches_naive_sort(parts, depth):
    data = b"".join(parts) * 2 + b"." * depth
    positions = np.arange(len(data) - depth + 1)
    ordered = [
        data[start : start + depth]
        for start in suffix_order(np.frombuffer(data, np.uint8), positions, depth)
    ]
    assert ordered == sorted(data[start : start + depth] for start in positions)
