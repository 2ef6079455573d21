"""Multi-pattern search based on Wu and Manber, "A Fast Algorithm for Multi-Pattern Searching" (1994)."""

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np

from epitherm.llm.arrays import (
    GOLDEN_GAMMA,
    LOW_BYTE_MASKS,
    sliding_uint64,
    concat_ranges,
)

MAX_WINDOW_BYTES = 48
LANE_BYTES = 512


class ShiftTable:
    """Finds patterns of at least ``width`` bytes by sliding a window of that width over a text.

    The hash of the window's last block determines the shift. When the shift is zero, the same hash
    selects the bucket of patterns whose first ``width`` bytes end in that block. These candidates
    are filtered by the hash of their first block, then verified by direct comparison.
    """

    def __init__(self, patterns: list[bytes]):
        self.width = min(MAX_WINDOW_BYTES, *map(len, patterns))
        self.block = min(8, (self.width + 1) // 2)
        self.bits = min(24, (32 * len(patterns) * self.width).bit_length())
        last_block_offset = self.width - self.block
        prefixes = sliding_uint64(
            np.frombuffer(
                b"".join(pattern[: self.width] for pattern in patterns), np.uint8
            )
        )
        starts = np.arange(len(patterns)) * self.width
        self.shifts = np.full(1 << self.bits, last_block_offset + 1, np.uint8)
        for offset in range(last_block_offset + 1):
            self.shifts[self._block_hash(prefixes, starts + offset)] = (
                last_block_offset - offset
            )
        keys = self._bucket_key(prefixes, starts)
        order = np.argsort(keys)
        self.keys = keys[order]
        self.patterns = [patterns[i] for i in order]

    def _block_hash(self, words64: np.ndarray, positions: np.ndarray) -> np.ndarray:
        return (
            (words64[positions] & LOW_BYTE_MASKS[self.block]) * GOLDEN_GAMMA
            >> 64 - self.bits
        ).astype(np.int64)

    def _bucket_key(self, words64: np.ndarray, starts: np.ndarray) -> np.ndarray:
        suffix_hash = self._block_hash(words64, starts + self.width - self.block)
        return suffix_hash << self.bits | self._block_hash(words64, starts)

    def _unskippable(self, words64: np.ndarray, num_windows: int) -> np.ndarray:
        """Return the start offsets of zero-shift windows. The scan is vectorized, with one cursor per lane of text."""
        cursors = np.arange(0, num_windows, LANE_BYTES)
        ends = np.minimum(cursors + LANE_BYTES, num_windows)
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self.shifts[
                self._block_hash(words64, cursors + self.width - self.block)
            ]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < ends
            cursors = cursors[is_active]
            ends = ends[is_active]
        return np.concatenate(candidates)

    def occurrences(self, text: bytes) -> Iterator[tuple[int, bytes]]:
        """Yield ``(start, pattern)`` for every match, including overlapping ones, in no particular order."""
        words64 = sliding_uint64(np.frombuffer(text, np.uint8))
        starts = self._unskippable(words64, len(text) - self.width + 1)
        keys = self._bucket_key(words64, starts)
        bucket_starts = np.searchsorted(self.keys, keys)
        counts = np.searchsorted(self.keys, keys, "right") - bucket_starts
        for start, idx in zip(
            np.repeat(starts, counts).tolist(),
            concat_ranges(bucket_starts, counts).tolist(),
        ):
            if text.startswith(self.patterns[idx], start):
                yield start, self.patterns[idx]


def build_shift_tables(patterns: Iterable[bytes]) -> list[ShiftTable]:
    """Build one table per pattern-length bucket, so that a few short patterns do not limit every shift."""
    length_buckets = defaultdict(list)
    for pattern in patterns:
        length_buckets[min(len(pattern), MAX_WINDOW_BYTES).bit_length()].append(pattern)
    return [ShiftTable(bucket) for bucket in length_buckets.values()]
