"""Vectorized NumPy helpers for batches of texts stored in one contiguous buffer."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 4 << 20

# SplitMix64 constants.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_FACTORS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class TextChunk(NamedTuple):
    """A batch of documents, where ``data[offsets[i]:offsets[i + 1]]`` holds the bytes of document ``ids[i]``."""

    ids: np.ndarray
    data: np.ndarray
    offsets: np.ndarray


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a binary array's bytes and the value offsets. The array must have no nulls."""
    values = values.cast(pa.large_binary())
    offsets = np.frombuffer(
        values.buffers()[1], np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(values.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array (the inverse of ``to_byte_buffer``). Offsets are in elements of ``data``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def texts_of(batch: pa.RecordBatch) -> TextChunk:
    """Convert a batch's ``doc_id`` and ``text`` columns to a ``TextChunk``."""
    return TextChunk(batch["doc_id"].to_numpy(), *to_byte_buffer(batch["text"]))


def split_batches(
    batches: Iterable[pa.RecordBatch], size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of at most ``size`` bytes of text plus one document, to bound task memory."""
    for batch in batches:
        if batch.num_rows:
            offsets = to_byte_buffer(batch["text"])[1]
            n_slices = offsets[-1] // size + 1
            for start, count in zip(
                *find_runs(offsets[:-1] * n_slices // (offsets[-1] + 1))
            ):
                yield batch.slice(start, count)
                # Workers are reused, and Arrow's pool would otherwise retain freed memory.
                pa.default_memory_pool().release_unused()


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], size: int = CHUNK_BYTES
) -> Iterator[TextChunk]:
    """Iterate over a partition's documents in chunks of about ``size`` bytes."""
    return map(texts_of, split_batches(batches, size))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element in the concatenated segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and every row that differs from the previous one."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive equal rows."""
    starts = np.flatnonzero(run_start_mask(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] > ends[:-1]
    return starts[is_new_span], ends[np.roll(is_new_span, -1)]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which every output bit depends on all input bits."""
    values = values.astype(np.uint64)
    for shift, factor in zip((30, 27), MIX_FACTORS):
        values ^= values >> shift
        values *= factor
    values ^= values >> 31
    return values


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset, zero-padded past the end."""
    return np.ndarray(
        len(data) + 1,
        "<u8",
        np.concatenate([data, np.zeros(8, np.uint8)]),
        strides=(1,),
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span."""
    windows = sliding_uint64(data)
    hashes = (
        mix64(windows[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * GOLDEN_GAMMA
    )
    long_spans = np.flatnonzero(lengths > 8)
    if len(long_spans):
        lane_counts = (lengths[long_spans] - 1) // 8
        span_ids = np.repeat(long_spans, lane_counts)
        lane_offsets = 8 * concat_ranges(1, lane_counts)
        lanes = (
            windows[starts[span_ids] + lane_offsets]
            & LOW_BYTE_MASKS[np.minimum(lengths[span_ids] - lane_offsets, 8)]
        )
        hashes[long_spans] += np.add.reduceat(
            mix64(lanes + mix64(lane_offsets)), lengths_to_offsets(lane_counts)[:-1]
        )
    return hashes


def hash_words(chunk: TextChunk) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every word and the word count of each document.

    Text is split on ASCII whitespace, and only ASCII letters are lowercased.
    """
    data = np.frombuffer(chunk.data.tobytes().lower(), np.uint8)
    data = np.insert(data, chunk.offsets, ord(" "))
    is_whitespace = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
    boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]) + 1
    starts, ends = boundaries[0::2], boundaries[1::2]
    word_counts = np.diff(
        np.searchsorted(starts, chunk.offsets + np.arange(len(chunk.offsets)))
    )
    return hash_spans(data, starts, ends - starts), word_counts
