"""Test Stupid Backoff scores against a recursive reference implementation."""

import math

import pytest

from epitherm.llm import parcels
from epitherm.llm.backoff_lm import (
    count_ngrams,
    score_against_the_rest,
    score_documents,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    texts_by_id,
    make_documents_df,
    apply_random_edits,
    prose,
    collect_sorted_rows,
)


def test_leave_one_out_scores_match_brute_force(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *(
            (seed, apply_random_edits(prose(seed % 5, 60), seed, 9))
            for seed in range(12)
        ),
        (50, "the " * 500),
    ]
    texts = texts_by_id(rows)
    corpus_counts = brute_force.ngram_counts(texts.values(), 3)
    actual = score_against_the_rest(make_documents_df(spark, rows)).collect()
    assert sorted(row.doc_id for row in actual) == list(texts)
    for row in actual:
        text = texts[row.doc_id]
        expected = brute_force.backoff_score(
            text, corpus_counts - brute_force.ngram_counts([text], 3), 3
        )
        assert (row.n_words, row.log10_score) == (
            len(brute_force.spaced_words(text)),
            pytest.approx(expected),
        )
        assert row.perplexity == (
            pytest.approx(10 ** (-expected / row.n_words)) if row.n_words else None
        )


def test_new_document_scores_match_hand_computed_values_with_multi_hop_shuffle(
    spark, monkeypatch
):
    monkeypatch.setattr(parcels, "FAN_OUT", 3)
    model = count_ngrams(
        make_documents_df(spark, [(1, "a b a c"), (2, "A b")]), order=2
    )
    assert model.n_words == 6
    assert [collect_sorted_rows(table, "count") for table in model.tables] == [
        [(1,), (2,), (3,)],
        [(1,), (1,), (2,)],
    ]

    scores = score_documents(
        make_documents_df(spark, [(7, "a b"), (8, "b c z")]), model
    )
    assert collect_sorted_rows(scores, "doc_id", "n_backoffs", "log10_score") == [
        (7, 0, pytest.approx(math.log10(3 / 6 * 2 / 3))),
        (8, 3, pytest.approx(math.log10(2 / 6 * (0.4 / 6) * (0.16 / 6)))),
    ]
