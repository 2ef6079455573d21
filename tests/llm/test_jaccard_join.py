"""Test the near-duplicate Jaccard join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from epitherm.llm import parity_sketch
from epitherm.llm.arrays import texts_of
from epitherm.llm.components import connected_components
from epitherm.llm.jaccard_join import find_links, find_near_copies
from epitherm.llm.parity_sketch import Similarity, build_parity_sketches, cell_postings
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    texts_by_id,
    make_documents_df,
    apply_random_edits,
    prose,
    collect_sorted_rows,
)


def make_numbered_words(start: int, count: int) -> str:
    return " ".join(f"w{number}" for number in range(start, start + count))


def make_similar_texts() -> list[str]:
    sizes = (36, 67, 140, 270)
    edited_variants = [
        apply_random_edits(prose(size, size), seed, seed % 4 * size // 70)
        for size in sizes
        for seed in range(9)
    ]
    shared_suffix_texts = [
        f"{prose(seed, seed % 25)} {prose(500, 60)}" for seed in range(600, 660)
    ]
    overlap_chain = [make_numbered_words(1000 + 10 * step, 104) for step in range(12)]
    threshold_cases = [
        make_numbered_words(0, 79),
        make_numbered_words(0, 104),
        make_numbered_words(200, 78),
        make_numbered_words(200, 104),
    ]
    texts = [
        *edited_variants,
        *shared_suffix_texts,
        *overlap_chain,
        *threshold_cases,
        *["la " * 9, "LA\tla " * 40, "a b c", "a b"] * 2,
    ]
    random.Random(0).shuffle(texts)
    return texts


def make_text_chunk(texts: list[str]):
    return texts_of(pa.record_batch({"doc_id": np.arange(len(texts)), "text": texts}))


@pytest.mark.parametrize(
    "words, percent, slice_bytes", [(5, 75, 2 << 20), (3, 85, 12_000)]
)
def test_components_match_brute_force(spark, words, percent, slice_bytes):
    long_near_duplicate = (9_000, apply_random_edits(EDGE_CASE_ROWS[-1][1], 0, 300))
    large_group = [
        (5_000 + seed, apply_random_edits(prose(77, 200), seed, 1))
        for seed in range(70)
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate(make_similar_texts()),
        *large_group,
        long_near_duplicate,
    ]
    actual = find_near_copies(
        make_documents_df(spark, rows), Similarity(words, percent), slice_bytes
    )
    assert collect_sorted_rows(actual) == brute_force.find_near_duplicates(
        texts_by_id(rows), words, percent
    )


def test_links_all_distinct_shingle_sets_that_meet_threshold(spark):
    rows = list(enumerate(make_similar_texts()))
    representative_ids = {}
    shingle_sets = {
        doc_id: frozenset(brute_force.shingles(text)) for doc_id, text in rows
    }
    expected_membership = [
        (doc_id, len(shingles), representative_ids.setdefault(shingles, doc_id))
        for doc_id, shingles in shingle_sets.items()
    ]
    pairs = [
        (representative_ids[a], representative_ids[b], len(a & b) / len(a | b))
        for a, b in combinations(representative_ids, 2)
    ]
    membership, links = find_links(make_documents_df(spark, rows), slice_bytes=20_000)
    assert collect_sorted_rows(membership) == expected_membership
    assert collect_sorted_rows(links) == [pair for pair in pairs if pair[2] >= 0.75]


def test_hamming_distance_never_exceeds_the_symmetric_difference():
    texts = make_similar_texts()
    similarity = Similarity()
    sketches = build_parity_sketches(*similarity.shingle_hashes(make_text_chunk(texts)))
    shingle_sets = [similarity.shingles(text.encode()) for text in texts]
    for i, j in combinations(range(len(texts)), 2):
        assert np.bitwise_count(sketches[i] ^ sketches[j]).sum() <= len(
            shingle_sets[i] ^ shingle_sets[j]
        )


@pytest.mark.parametrize("cells_per_difference, fewest_cells", [(2.25, 32), (0.1, 1)])
def test_shared_cells_exceed_spare_count_for_similar_sets_of_any_size(
    monkeypatch, cells_per_difference, fewest_cells
):
    monkeypatch.setattr(parity_sketch, "CELLS_PER_DIFFERENCE", cells_per_difference)
    monkeypatch.setattr(parity_sketch, "FEWEST_CELLS", fewest_cells)
    for size in range(1, 140):
        for similar_text in (
            make_numbered_words(0, size * 4 // 3 + 4),
            make_numbered_words(size // 7, size + 4),
        ):
            postings = cell_postings(
                make_text_chunk([make_numbered_words(0, size + 4), similar_text]),
                Similarity(),
            )
            shared_keys = np.intersect1d(
                *(postings["key"][postings["doc_id"] == doc_id] for doc_id in (0, 1))
            )
            shared_mask = np.isin(postings["key"], shared_keys) & (
                postings["band"] == size.bit_length()
            )
            assert shared_mask.sum() // 2 > postings["spare"][shared_mask].max()


def test_connected_components_of_path_and_star_graphs_across_tasks(spark):
    path = random.Random(1).sample(range(100, 110), 10)
    edges = [*zip(path, path[1:]), *((500, leaf) for leaf in range(400, 410))]
    actual = connected_components(
        spark.createDataFrame(edges, "a long, b long"), edges_per_task=7
    )
    assert collect_sorted_rows(actual) == [
        (node, 100 if node < 400 else 400)
        for node in (*range(101, 110), *range(401, 410), 500)
    ]


def test_rejects_similarity_threshold_too_low_for_sketches():
    with pytest.raises(ValueError, match="above 50 percent"):
        Similarity(percent=40)
