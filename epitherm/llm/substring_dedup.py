"""Exact substring deduplication using sharded suffix arrays.

Each window of ``min_bytes`` has an anchor (minimizer): its substring with the smallest hash.
Identical windows have identical anchors, so the suffix array can be partitioned by anchor into
independent shards, and windows with a unique anchor need no sorting. Adjacent windows usually share
an anchor and are shuffled as one segment. Shard input is highly repetitive, which prefix-free
parsing exploits.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epitherm.llm.arrays import (
    TextChunk,
    to_binary_array,
    run_start_mask,
    merge_spans,
    hash_spans,
    mix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    find_runs,
    split_batches,
    texts_of,
)
from epitherm.llm.corpus import prepare_corpus, total_bytes, anti_join_docs
from epitherm.llm.exact_dedup import find_exact_copies
from epitherm.llm.parcels import PARCEL_SPARK_SCHEMA, ShuffleRoute, plan_shuffle_route
from epitherm.llm.prefix_free_parse import TRIGGER_BYTES, rolling_hashes, suffix_order
from epitherm.llm.scratch import stored, tidies_up
from epitherm.llm.shared_keys import find_shared_postings
from epitherm.operators.joins import lookup_join

MIN_BYTES = 100
SEGMENTS_PER_SHARD = 25_000
SHARD_LOAD_BYTES = 6 << 20
# Number of positions or segments processed per NumPy batch.
STEP = 1 << 16


def _anchor_bytes(min_bytes: int) -> int:
    return 1 << (min_bytes // 4).bit_length()


def _num_anchor_positions(min_bytes: int) -> int:
    """Return the number of anchor positions in a window, which is also how many windows can share an anchor."""
    return min_bytes - _anchor_bytes(min_bytes) + 1


def _find_anchored_segments(chunk: TextChunk, min_bytes: int) -> dict[str, np.ndarray]:
    """Find runs of ``count`` windows, beginning at document offset ``start``, that share an anchor occurrence.

    In periodic text the same anchor recurs every few bytes. The second and later occurrences are
    merged into one run, separate from the first so that the anchor is still detected as repeated.
    """
    num_positions = _num_anchor_positions(min_bytes)
    doc_lengths = np.diff(chunk.offsets)
    tail_lengths = np.minimum(doc_lengths, min_bytes - 1)
    is_window_start = np.ones(len(chunk.data), bool)
    is_window_start[concat_ranges(chunk.offsets[1:] - tail_lengths, tail_lengths)] = (
        False
    )
    segments = [(np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64))]
    for offset in range(0, len(chunk.data) - min_bytes + 1, STEP):
        hashes = rolling_hashes(
            chunk.data[offset : offset + STEP + min_bytes - 1], _anchor_bytes(min_bytes)
        )
        minimizers = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
        covered = 1
        while covered < num_positions:
            shift = min(covered, num_positions - covered)
            minimizers = np.minimum(minimizers[:-shift], minimizers[shift:])
            covered = covered + shift
        is_valid = is_window_start[offset : offset + len(minimizers)]
        starts, counts = find_runs(minimizers, is_valid)
        starts, counts = starts[is_valid[starts]], counts[is_valid[starts]]
        keys = mix64(hashes[minimizers[starts].astype(np.uint32)])
        is_first = run_start_mask(keys, starts - lengths_to_offsets(counts)[:-1])
        run_starts = np.flatnonzero(is_first | np.roll(is_first, 1))
        segments.append(
            (
                keys[run_starts],
                offset + starts[run_starts],
                np.add.reduceat(counts, run_starts),
            )
        )
    keys, starts, counts = map(np.concatenate, zip(*segments))
    doc_idx = np.searchsorted(chunk.offsets, starts, "right") - 1
    return {
        "key": keys,
        "doc_id": chunk.ids[doc_idx],
        "start": starts - chunk.offsets[doc_idx],
        "count": counts,
    }


def _merge_adjacent_runs(
    doc_ids: np.ndarray, starts: np.ndarray, counts: np.ndarray
) -> dict[str, np.ndarray]:
    """Merge contiguous runs of windows within each document."""
    is_run_start = run_start_mask(doc_ids)
    is_run_start[1:] |= starts[1:] != (starts + counts)[:-1]
    run_idx = np.flatnonzero(is_run_start)
    return {
        "doc_id": doc_ids[run_idx],
        "start": starts[run_idx],
        "count": np.add.reduceat(counts, run_idx, dtype="i4"),
    }


class _SegmentRouter:
    """Extracts segments from a text chunk and routes them to shards. The chunk must be sorted by document id."""

    def __init__(self, chunk: TextChunk, route: ShuffleRoute, min_bytes: int):
        self._chunk = chunk
        self._route = route
        self._min_bytes = min_bytes
        self._width = route.dtype["text"].shape[0]
        self._windows = sliding_window_view(
            np.pad(chunk.data, (0, self._width)), self._width
        )

    def _located(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        doc_idx = np.searchsorted(self._chunk.offsets, positions, "right") - 1
        return self._chunk.ids[doc_idx], positions - self._chunk.offsets[doc_idx]

    def records(
        self,
        positions: np.ndarray,
        counts: np.ndarray,
        keys: np.ndarray,
        is_hot: np.ndarray,
    ) -> Iterator:
        """Yield shuffle records for segments in text order. Duplicates are marked ``settled`` and omit their text.

        A hot anchor would skew its shard, so its windows are routed individually by their own hash.
        """
        text = self._windows[positions] * (
            np.arange(self._width) < (counts + self._min_bytes - 1)[:, None]
        )
        codes = (
            to_binary_array(text.ravel(), np.arange(len(text) + 1) * self._width)
            .dictionary_encode()
            .indices
        )
        is_new = np.zeros(len(text), bool)
        is_new[np.unique(codes.to_numpy(), return_index=True)[1]] = True

        duplicates = _merge_adjacent_runs(
            *self._located(positions[~is_new]), counts[~is_new]
        )
        settled = self._route.records(
            self._route.bucket_of(mix64(duplicates["doc_id"])),
            settled=True,
            **duplicates,
        )
        unsplit = is_new & ~is_hot
        doc_ids, starts = self._located(positions[unsplit])
        shards = self._route.bucket_of(mix64(keys[unsplit]))
        pending = self._route.records(
            shards,
            doc_id=doc_ids,
            start=starts,
            count=counts[unsplit],
            text=text[unsplit],
        )
        yield np.concatenate([settled, pending])

        hot_positions = concat_ranges(
            positions[is_new & is_hot], counts[is_new & is_hot]
        )
        for offset in range(0, len(hot_positions), STEP):
            batch = hot_positions[offset : offset + STEP]
            ones = np.ones(len(batch), np.int64)
            yield from self.records(
                batch,
                ones,
                hash_spans(self._chunk.data, batch, ones * self._min_bytes),
                ones == 0,
            )


def _route_segments(
    batches: Iterable[pa.RecordBatch], route: ShuffleRoute, min_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        chunk = texts_of(batch)
        fields = batch["segments"].flatten().flatten()
        starts, counts, keys, is_hot = (
            field.to_numpy(zero_copy_only=False) for field in fields
        )
        positions = (
            np.repeat(chunk.offsets[:-1], batch["segments"].value_lengths().to_numpy())
            + starts
        )
        # Split long runs from periodic text to fit the fixed record size.
        num_splits = -(-counts // (max_count := _num_anchor_positions(min_bytes)))
        run_idx = lengths_to_segment_ids(num_splits)
        shift = concat_ranges(0, num_splits) * max_count
        columns = (
            positions[run_idx] + shift,
            np.minimum(counts[run_idx] - shift, max_count),
            keys[run_idx],
            is_hot[run_idx],
        )
        router = _SegmentRouter(chunk, route, min_bytes)
        for offset in range(0, len(run_idx), STEP):
            for records in router.records(
                *(column[offset : offset + STEP] for column in columns)
            ):
                yield from route.pack(records)


def _mark_repeated_strings(segments: np.ndarray, min_bytes: int) -> np.ndarray:
    """Return a mask of the windows that duplicate an earlier one. Segments must be in corpus order."""
    # The zero padding after each segment is a parse trigger, so identical segments parse identically.
    sizes = segments["count"] + min_bytes - 1 + TRIGGER_BYTES
    text = segments["text"][np.arange(segments["text"].shape[1]) < sizes[:, None]]
    positions = concat_ranges(lengths_to_offsets(sizes)[:-1], segments["count"])
    order = suffix_order(text, positions, min_bytes)

    windows = np.ndarray(len(text) - min_bytes + 1, f"S{min_bytes}", text, strides=(1,))
    is_group_start = np.ones(len(order), bool)
    for offset in range(0, len(order), STEP):
        sorted_windows = windows[positions[order[offset : offset + STEP + 1]]]
        is_group_start[offset + 1 : offset + STEP + 1] = (
            sorted_windows[1:] != sorted_windows[:-1]
        )
    is_repeat = np.ones(len(order), bool)
    is_repeat[np.minimum.reduceat(order, np.flatnonzero(is_group_start))] = False
    return is_repeat


def _search_shards(
    batches: Iterable[pa.RecordBatch], route: ShuffleRoute, min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield runs of repeated windows. Only segments containing a first occurrence are buffered between batches."""
    for shard_batches in route.received(batches, SHARD_LOAD_BYTES):
        buffer = np.empty(0, route.dtype)
        for records in shard_batches:
            yield pa.record_batch(
                {
                    name: records[name][records["settled"]]
                    for name in ("doc_id", "start", "count")
                }
            )
            buffer = np.concatenate([buffer, records.compress(~records["settled"])])
            if len(buffer):
                buffer = buffer.take(np.lexsort((buffer["start"], buffer["doc_id"])))
                is_repeat = _mark_repeated_strings(buffer, min_bytes)
                segment_ids = lengths_to_segment_ids(buffer["count"])
                starts = concat_ranges(buffer["start"], buffer["count"])[
                    is_repeat
                ].astype(np.int32)
                yield pa.record_batch(
                    _merge_adjacent_runs(
                        buffer["doc_id"][segment_ids[is_repeat]],
                        starts,
                        np.ones_like(starts),
                    )
                )
                buffer = buffer.compress(
                    np.bincount(segment_ids[~is_repeat], minlength=len(buffer)) > 0
                )


def _find_repeated_runs(
    corpus: DataFrame, min_bytes: int, segments_per_shard: int
) -> DataFrame:
    """Return runs (``doc_id``, ``start``, ``count``) of consecutive windows that each also occur earlier."""
    num_positions = _num_anchor_positions(min_bytes)
    find_segments = partial(_find_anchored_segments, min_bytes=min_bytes)
    postings = find_shared_postings(
        corpus,
        find_segments,
        ["start", "count"],
        2 * total_bytes(corpus) // num_positions,
    )

    spark = corpus.sparkSession
    num_segments = postings.count()
    skew_threshold = (
        num_segments
        // plan_shuffle_route(spark, num_segments, segments_per_shard).buckets
    )
    anchor_counts = postings.groupBy("key").agg(
        F.count("*").alias("segments"), F.sum("count").alias("strings")
    )
    hot_anchors = stored(
        anchor_counts.filter(F.col("segments") > skew_threshold).drop("segments")
    )
    num_hot_anchors, num_hot_windows = hot_anchors.agg(
        F.count("*"), F.coalesce(F.sum("strings"), F.lit(0))
    ).first()
    segment = F.struct(
        "start", "count", "key", F.col("strings").isNotNull().alias("crowded")
    )
    segments_by_doc = (
        lookup_join(postings, hot_anchors, ["key"], num_hot_anchors)
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(segment)).alias("segments"))
    )

    width = num_positions + min_bytes - 1 + TRIGGER_BYTES
    fields = {
        "doc_id": "i8",
        "start": "i4",
        "count": "i4",
        "settled": "?",
        "text": f"({width},)u1",
    }
    route = plan_shuffle_route(
        spark, num_segments + num_hot_windows, segments_per_shard, **fields
    )
    sorted_docs = corpus.join(segments_by_doc, "doc_id").sortWithinPartitions("doc_id")
    packed = sorted_docs.mapInArrow(
        partial(_route_segments, route=route, min_bytes=min_bytes), PARCEL_SPARK_SCHEMA
    )
    search = partial(_search_shards, route=route, min_bytes=min_bytes)
    return stored(
        route.deliver(packed).mapInArrow(search, "doc_id long, start int, count int")
    )


def _remove_covered_spans(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        chunk = texts_of(batch)
        # Leave a one-byte gap after each document so spans never merge across documents.
        padded_offsets = chunk.offsets + np.arange(len(chunk.offsets))
        shift = np.repeat(
            padded_offsets[:-1],
            batch["covered"].value_lengths().fill_null(0).to_numpy(),
        )
        starts, ends = merge_spans(
            *(
                shift + field.to_numpy()
                for field in batch["covered"].flatten().flatten()
            )
        )
        span_offsets = np.searchsorted(starts, padded_offsets)
        doc_idx = lengths_to_segment_ids(np.diff(span_offsets))
        bounds = np.column_stack([starts - doc_idx, ends - doc_idx]).ravel()
        keep_mask = np.repeat(
            np.arange(len(bounds) + 1) % 2 == 0,
            np.diff(bounds, prepend=0, append=len(chunk.data)),
        )
        spans = pa.StructArray.from_arrays(
            [starts - padded_offsets[doc_idx], ends - padded_offsets[doc_idx]],
            ["start", "end"],
        )
        yield pa.record_batch(
            {
                "doc_id": chunk.ids,
                "n_bytes": np.diff(chunk.offsets),
                "removed": pa.ListArray.from_arrays(span_offsets, spans),
                "kept": to_binary_array(
                    chunk.data[keep_mask],
                    chunk.offsets - lengths_to_offsets(ends - starts)[span_offsets],
                ),
            }
        )


@tidies_up
def remove_repeated_passages(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    segments_per_shard: int = SEGMENTS_PER_SHARD,
) -> DataFrame:
    """Remove every byte covered by a window of ``min_bytes`` that also occurs earlier in the corpus.

    Occurrences are ordered by document id, then start offset. Windows never cross documents and
    are matched against the original input. Null, empty and short texts are left unchanged; see the
    package docstring for other edge cases. Later exact copies of a document are removed in full,
    so they skip the suffix sort. Returns ``doc_id``, ``n_bytes``, the maximal ``removed`` spans
    (``start``, ``end``) and the ``kept`` bytes. A removal may split a multi-byte character.
    """
    corpus = prepare_corpus(docs)
    duplicate_docs = (
        find_exact_copies(docs)
        .filter("NOT kept")
        .select("doc_id", F.lit(True).alias("is_copy"))
    )
    repeated_runs = _find_repeated_runs(
        anti_join_docs(corpus, duplicate_docs), min_bytes, segments_per_shard
    )
    span = F.struct(
        "start", (F.col("start") + F.col("count") + min_bytes - 1).alias("end")
    )
    spans = repeated_runs.groupBy("doc_id").agg(F.collect_list(span).alias("spans"))

    n_bytes = F.octet_length("text")
    full_span = F.array(F.struct(F.lit(0).alias("start"), n_bytes.alias("end")))
    covered = F.when(F.col("is_copy") & (n_bytes >= min_bytes), full_span).otherwise(
        F.col("spans")
    )
    annotated_docs = corpus.join(spans, "doc_id", "left").join(
        duplicate_docs, "doc_id", "left"
    )
    return annotated_docs.select("doc_id", "text", covered.alias("covered")).mapInArrow(
        _remove_covered_spans,
        "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary",
    )
