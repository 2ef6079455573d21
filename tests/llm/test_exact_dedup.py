"""Test exact deduplication against grouping by full text."""

import hashlib

import pytest

from epitherm.llm import exact_dedup
from epitherm.llm.corpus import prepare_corpus
from epitherm.llm.exact_dedup import find_exact_copies
from epitherm.operators import joins
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    texts_by_id,
    make_documents_df,
    prose,
    collect_sorted_rows,
)

ROWS = [
    *EDGE_CASE_ROWS,
    *((n, "hot" if n % 3 == 0 else prose(n % 70, 5)) for n in range(300)),
    (300, "hot "),
    (301, "Hot"),
]


@pytest.mark.parametrize("keep, rounds, as_if_large", [(max, 3, False), (min, 2, True)])
def test_keeps_one_document_per_distinct_text(
    spark, monkeypatch, keep, rounds, as_if_large
):
    if as_if_large:
        monkeypatch.setattr(exact_dedup, "ENTRIES_PER_LANE", 8)
        monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    expected = []
    for doc_id, text in (corpus := texts_by_id(ROWS)).items():
        group = [other_id for other_id in corpus if corpus[other_id] == text]
        digest = hashlib.sha256(text.encode()).digest()
        expected.append(
            (doc_id, keep(group), len(group), doc_id == keep(group), digest)
        )
    assert (
        collect_sorted_rows(
            find_exact_copies(
                make_documents_df(spark, ROWS).repartition(11), keep is max, rounds
            )
        )
        == expected
    )


def test_hash_collision_raises_error(spark):
    colliding_group = spark.createDataFrame(
        [(1, 1), (2, 1)], "doc_id long, keep_id long"
    )
    with pytest.raises(RuntimeError, match="Document 1 shares its SHA-256 digest"):
        exact_dedup._verify_duplicate_bytes(
            prepare_corpus(make_documents_df(spark, [(1, "a"), (2, "b")])),
            colliding_group,
        )
