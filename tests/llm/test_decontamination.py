"""Test benchmark decontamination against a brute-force scan of every position."""

from itertools import product

from hypothesis import given
from hypothesis import strategies as st

from epitherm.llm.decontamination import drop_contaminated, find_benchmark_passages
from epitherm.llm.wu_manber import build_shift_tables
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    texts_by_id,
    make_documents_df,
    prose,
    collect_sorted_rows,
)

TEN_WORDS = "one two three four five six seven eight nine ten"
BENCHMARK_ITEMS = [
    (9, prose(1, 40)),
    (10, prose(1, 25)),
    (10, prose(1, 25)),
    (2, TEN_WORDS),
    (3, "Zero 0"),
    (4, "漢字"),
    (5, "la " * 12),
    (6, None),
    (7, "?!"),
    (None, "an unnamed item"),
]
TEXTS = [
    f"{prose(2, 50)} {prose(1, 40).upper()} {prose(3, 50)}",
    f"{prose(2, 50)} {prose(1, 40)} {prose(3, 50)} zero_0",
    TEN_WORDS.title().replace(" ", ",\n-- "),
    f"someone{TEN_WORDS[3:]} {TEN_WORDS}th",
    *(TEN_WORDS[:23], TEN_WORDS[23:]),
    "la " * 5_000,
    "An unnamed item!",
    f"{EDGE_CASE_ROWS[-1][1]} {TEN_WORDS}",
]


def test_matches_are_independent_of_shard_count(spark):
    rows = [*enumerate(TEXTS), *EDGE_CASE_ROWS]
    benchmark = spark.createDataFrame(BENCHMARK_ITEMS, "item_id long, text string")
    expected = brute_force.find_benchmark_matches(texts_by_id(rows), BENCHMARK_ITEMS)
    docs = make_documents_df(spark, rows, partitions=1)
    for shard_bytes in (1 << 20, 6_000):
        assert (
            collect_sorted_rows(
                find_benchmark_passages(docs, benchmark, shard_bytes=shard_bytes)
            )
            == expected
        )

    decontaminated = drop_contaminated(docs, benchmark)
    assert decontaminated.dtypes == docs.dtypes
    assert collect_sorted_rows(decontaminated, "doc_id") == [
        (doc_id,)
        for doc_id, _, matched_positions, _ in expected
        if not matched_positions
    ]


def test_empty_benchmark_produces_no_matches(spark):
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert collect_sorted_rows(
        find_benchmark_passages(make_documents_df(spark, [(1, TEN_WORDS)]), benchmark)
    ) == [(1, 10, [], [])]


@given(
    st.text("ab", min_size=1, max_size=60),
    st.lists(st.tuples(st.integers(0, 39), st.integers(1, 90))),
)
def test_shift_tables_find_all_occurrences(base_text, pattern_spans):
    text = (base_text * 40 + "c" + base_text[::-1] * 3).encode()
    patterns = {
        b"abc",
        *(text[start : start + length] for start, length in pattern_spans),
    }
    actual = sorted(
        occurrence
        for table in build_shift_tables(patterns)
        for occurrence in table.occurrences(text)
    )
    candidates = product(range(len(text)), sorted(patterns))
    assert actual == [
        (start, pattern)
        for start, pattern in candidates
        if text.startswith(pattern, start)
    ]
