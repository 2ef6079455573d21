"""Parity sketches of shingle sets.

Each shingle is hashed to one position of a sketch and XORed into it. When two documents' sketches
are compared, shared shingles cancel out and every other shingle changes one position. The Hamming
distance between the sketches is therefore a lower bound on the size of the symmetric difference.

Sketches come in two widths. One bit per position makes comparisons cheap. One 64-bit cell per
position is used for the pigeonhole join, where each cell must be a selective join key.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import pairwise

import numpy as np

from epitherm.llm.arrays import (
    GOLDEN_GAMMA,
    TextChunk,
    run_start_mask,
    mix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    find_runs,
    hash_words,
)

BITS_PER_SHINGLE = 8
CELLS_PER_DIFFERENCE = 2.25
FEWEST_CELLS = 32


@dataclass(frozen=True)
class Similarity:
    """Documents match if their ``shingle_words``-word shingle sets have Jaccard similarity of at least ``percent``."""

    shingle_words: int = 5
    percent: int = 75

    def __post_init__(self):
        if self.shingle_words < 1 or not 50 < self.percent <= 100:
            raise ValueError(
                "A shingle needs a word, and sketches can only bound a similarity above 50 percent"
            )

    def allowed_difference(
        self, sizes: np.ndarray | int, other_sizes: np.ndarray
    ) -> np.ndarray:
        """Return the largest symmetric difference at which sets of these sizes still match."""
        return (sizes + other_sizes) * (100 - self.percent) // (100 + self.percent)

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return the text's unhashed shingles. Too few words for a full shingle form a single shorter one."""
        words = text.lower().split()
        return set(
            zip(
                *(
                    words[offset:]
                    for offset in range(min(self.shingle_words, len(words)))
                )
            )
        )

    def shingle_hashes(self, chunk: TextChunk) -> tuple[np.ndarray, np.ndarray]:
        """Return each document's distinct 64-bit shingle hashes in ascending order, and the count per document."""
        word_hashes, word_counts = hash_words(chunk)
        padding = self.shingle_words - 1
        word_offsets = lengths_to_offsets(word_counts)
        word_hashes = np.insert(word_hashes, np.repeat(word_offsets[1:], padding), 0)
        hashes = np.zeros(len(word_hashes) - padding, np.uint64)
        for offset in range(self.shingle_words):
            hashes = hashes * GOLDEN_GAMMA + word_hashes[offset : offset + len(hashes)]
        sizes = np.maximum(word_counts - padding, np.minimum(word_counts, 1))
        hashes = mix64(
            hashes[
                concat_ranges(
                    word_offsets[:-1] + padding * np.arange(len(word_counts)), sizes
                )
            ]
        )
        for start, end in pairwise(lengths_to_offsets(sizes).tolist()):
            hashes[start:end].sort()
        doc_indices = lengths_to_segment_ids(sizes)
        is_distinct = run_start_mask(doc_indices, hashes)
        return hashes[is_distinct], np.bincount(
            doc_indices[is_distinct], minlength=len(sizes)
        )


def cell_postings(chunk: TextChunk, similarity: Similarity) -> dict[str, np.ndarray]:
    """Return a join key for each non-empty cell of each document's sketches.

    A pair is assigned to the size band of its smaller set. Bands are powers of two, so a document
    is sketched for its own band and possibly the one below. If it can differ from a match in at most
    ``k`` cells, any ``k + 1`` cells include an equal one; ``spare`` counts its cells beyond that. The
    rare sketch with at most ``k`` non-empty cells also emits one sentinel key for its empty cells.
    """
    hashes, sizes = similarity.shingle_hashes(chunk)
    doc_bands = np.frexp(sizes)[1]
    min_bands = np.frexp(-(-sizes * similarity.percent // 100))[1]
    non_empty_docs = np.flatnonzero(sizes)
    lower_band_docs = np.flatnonzero(min_bands < doc_bands)
    doc_indices = np.concatenate([non_empty_docs, lower_band_docs])
    bands = np.concatenate(
        [doc_bands[non_empty_docs], min_bands[lower_band_docs]]
    ).astype(np.int64)
    max_match_sizes = np.where(
        bands == doc_bands[doc_indices],
        sizes[doc_indices] * 100 // similarity.percent,
        (1 << bands) - 1,
    )
    max_differences = similarity.allowed_difference(sizes[doc_indices], max_match_sizes)
    widths = (1 << bands) * (
        100 - similarity.percent
    ) // similarity.percent * CELLS_PER_DIFFERENCE + FEWEST_CELLS

    sketch_ids = lengths_to_segment_ids(sizes[doc_indices])
    hashes = hashes[
        concat_ranges(lengths_to_offsets(sizes)[doc_indices], sizes[doc_indices])
    ]
    positions = (hashes >> 32) * widths.astype(np.uint64)[sketch_ids] >> 32
    cell_starts = find_runs(sketch_ids, positions)[0]
    cells = (
        np.bitwise_xor.reduceat(hashes, cell_starts)
        + positions[cell_starts] * GOLDEN_GAMMA
    )
    spare_counts = (
        np.bincount(sketch_ids[cell_starts], minlength=len(doc_indices))
        - max_differences
        - 1
    )
    sparse_ids = np.flatnonzero(spare_counts < 0)
    cells = np.append(cells, np.zeros(len(sparse_ids), np.uint64))
    sketch_ids = np.append(sketch_ids[cell_starts], sparse_ids)
    return {
        "key": mix64(cells + mix64(bands)[sketch_ids]),
        "doc_id": chunk.ids[doc_indices][sketch_ids],
        "band": bands[sketch_ids],
        "spare": np.maximum(spare_counts, 0)[sketch_ids],
    }


def build_parity_sketches(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Build one bit sketch per set, as a row of 64-bit words in which each shingle flips one bit."""
    sketches = np.zeros(
        (len(sizes), sizes.max() * BITS_PER_SHINGLE // 64 + 1), np.uint64
    )
    word_indices = lengths_to_segment_ids(sizes) * sketches.shape[1] + (
        (hashes >> 6) % np.uint64(sketches.shape[1])
    ).astype(np.int64)
    np.bitwise_xor.at(sketches.ravel(), word_indices, np.uint64(1) << (hashes & 63))
    return sketches


def find_links_in_tile(
    tile: TextChunk, component_ids: np.ndarray, num_probes: int, similarity: Similarity
) -> Iterator[tuple]:
    """Find matches between the first ``num_probes`` documents and the rest, or among all if all are probes.

    Yields both documents' indices in the tile and their Jaccard similarity. Documents in the same
    component are not compared, and the caller may merge ``component_ids`` in place between yields.
    Bit sketches prune most other pairs, and the remaining candidates are verified on exact shingles.
    """

    @cache
    def get_shingles(doc_idx: int) -> set:
        return similarity.shingles(
            tile.data[tile.offsets[doc_idx] : tile.offsets[doc_idx + 1]].tobytes()
        )

    hashes, sizes = similarity.shingle_hashes(tile)
    sketches = build_parity_sketches(hashes, sizes)
    for doc_idx in range(num_probes):
        start = num_probes if num_probes < len(component_ids) else doc_idx + 1
        candidates = start + np.flatnonzero(
            component_ids[start:] != component_ids[doc_idx]
        )
        distances = np.bitwise_count(sketches[candidates] ^ sketches[doc_idx]).sum(
            axis=1, dtype=np.int64
        )
        for other_idx in candidates[
            distances
            <= similarity.allowed_difference(sizes[doc_idx], sizes[candidates])
        ].tolist():
            if component_ids[other_idx] != component_ids[doc_idx]:
                intersection_size = len(get_shingles(doc_idx) & get_shingles(other_idx))
                union_size = (
                    len(get_shingles(doc_idx))
                    + len(get_shingles(other_idx))
                    - intersection_size
                )
                if 100 * intersection_size >= similarity.percent * union_size:
                    yield doc_idx, other_idx, intersection_size / union_size
