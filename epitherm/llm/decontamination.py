"""Detect benchmark passages in documents with a Wu-Manber search, without shuffling the document text."""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epitherm.errors import require_columns
from epitherm.llm.arrays import (
    TextChunk,
    merge_spans,
    lengths_to_offsets,
    concat_ranges,
    iter_text_chunks,
)
from epitherm.llm.corpus import deduplicate_by_key, prepare_corpus, anti_join_docs
from epitherm.llm.scratch import stored, tidies_up
from epitherm.llm.wu_manber import ShiftTable, build_shift_tables

WINDOW_WORDS = 10
SHARD_BYTES = 64 << 20
# Task memory overhead of one (window, item) entry, excluding the string contents.
BYTES_PER_ENTRY = 200

# Keep digits, letters and non-ASCII bytes as word characters, lowercasing A-Z; map every other byte to a space.
_NORMALIZATION_TABLE = bytes(
    code if code > 0x7F or chr(code).isalnum() else ord(" ") for code in range(256)
).lower()
_HIT_SCHEMA = "doc_id long, n_words long, hit_words array<int>, item_ids array<string>"


def _windows(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Yield each item's distinct windows, with a space before and after every word so that only whole words match."""
    for batch in batches:
        for item_id, text in zip(
            batch["item_id"].to_pylist(), batch["text"].to_pylist()
        ):
            if words := text.translate(_NORMALIZATION_TABLE).split():
                starts = range(max(1, len(words) - size + 1))
                windows = sorted(
                    {
                        b" %b " % b" ".join(words[start : start + size])
                        for start in starts
                    }
                )
                yield pa.record_batch(
                    {
                        "window": windows,
                        "item_id": pa.array([item_id] * len(windows), pa.string()),
                    }
                )


def _normalize_words(chunk: TextChunk) -> tuple[np.ndarray, np.ndarray]:
    """Return the chunk's normalized words, each surrounded by single spaces, and each document's word offset."""
    data = np.insert(
        np.frombuffer(chunk.data.tobytes().translate(_NORMALIZATION_TABLE), np.uint8),
        chunk.offsets,
        ord(" "),
    )
    is_space = data == ord(" ")
    word_starts = np.flatnonzero(is_space[:-1] & ~is_space[1:])
    word_offsets = np.searchsorted(
        word_starts, chunk.offsets + np.arange(len(chunk.offsets))
    )
    return data[np.append(True, ~(is_space[1:] & is_space[:-1]))], word_offsets


def _search_batches(
    batches: Iterable[pa.RecordBatch],
    tables: list[ShiftTable],
    items_of: dict[bytes, list[str]],
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        normalized, word_offsets = _normalize_words(chunk)
        text, space_positions = normalized.tobytes(), np.flatnonzero(
            normalized == ord(" ")
        )
        matches = [
            occurrence for table in tables for occurrence in table.occurrences(text)
        ]
        starts = np.searchsorted(space_positions, [start for start, _ in matches])
        ends = np.searchsorted(
            space_positions, [start + len(window) - 1 for start, window in matches]
        )
        doc_indices = np.searchsorted(word_offsets, starts, "right") - 1
        within_one_document = np.flatnonzero(ends <= word_offsets[doc_indices + 1])

        items_by_doc = defaultdict(set)
        for doc, window in {
            (doc_indices[i], matches[i][1]) for i in within_one_document
        }:
            items_by_doc[doc].update(items_of[window])
        starts, ends = merge_spans(
            starts[within_one_document], ends[within_one_document]
        )
        hit_indices = concat_ranges(starts, ends - starts)
        hit_counts = np.diff(np.searchsorted(hit_indices, word_offsets))
        positions_in_doc = (
            hit_indices - np.repeat(word_offsets[:-1], hit_counts)
        ).astype(np.int32)
        yield pa.record_batch(
            {
                "doc_id": chunk.ids,
                "n_words": np.diff(word_offsets),
                "hit_words": pa.ListArray.from_arrays(
                    lengths_to_offsets(hit_counts), positions_in_doc
                ),
                "item_ids": pa.array(
                    [sorted(items_by_doc[doc]) for doc in range(len(hit_counts))],
                    pa.list_(pa.string()),
                ),
            }
        )


def _search_shard(corpus: DataFrame, windows: DataFrame) -> DataFrame:
    items_by_window = dict(
        windows.groupBy("window").agg(F.collect_set("item_id")).collect()
    )
    return corpus.mapInArrow(
        partial(
            _search_batches,
            tables=build_shift_tables(items_by_window),
            items_of=items_by_window,
        ),
        _HIT_SCHEMA,
    )


@tidies_up
def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return every document with the positions of the words covered by a matching benchmark window.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. A window is
    ``window_words`` consecutive words of an item (``item_id``, ``text``), or all words of a shorter
    item. Null texts have no words. An item with a null id produces hits but is not listed, and a
    duplicate item is listed once. See the package documentation for other input edge cases.

    The windows are split by size and broadcast in shards of about ``shard_bytes``; each shard costs
    one scan of the corpus. Returns ``doc_id``, ``n_words``, ``hit_words`` (zero-based positions)
    and ``item_ids`` (the items with a matching window, sorted as strings).
    """
    require_columns(benchmark.columns, ["item_id", "text"], "the benchmark")
    items = benchmark.selectExpr(
        "CAST(item_id AS STRING) AS item_id", "CAST(text AS BINARY) AS text"
    )
    windows = stored(
        items.dropna(subset="text").mapInArrow(
            partial(_windows, size=window_words), "window binary, item_id string"
        )
    )
    entry_bytes = (
        F.octet_length("window")
        + F.coalesce(F.octet_length("item_id"), F.lit(0))
        + BYTES_PER_ENTRY
    )
    n_shards = (windows.agg(F.sum(entry_bytes)).first()[0] or 0) // shard_bytes + 1
    corpus = prepare_corpus(docs)
    shard_id = F.pmod(F.xxhash64("window", "item_id"), F.lit(n_shards))
    shard_hits = [
        _search_shard(corpus, windows.filter(shard_id == i)) for i in range(n_shards)
    ]
    merge_exprs = [
        F.array_sort(F.array_distinct(F.flatten(F.collect_list(name)))).alias(name)
        for name in ("hit_words", "item_ids")
    ]
    return (
        reduce(DataFrame.union, shard_hits)
        .groupBy("doc_id", "n_words")
        .agg(*merge_exprs)
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return the rows of ``docs`` that contain no benchmark window."""
    hits = find_benchmark_passages(docs, benchmark, window_words)
    return anti_join_docs(
        deduplicate_by_key(docs),
        stored(hits.filter(F.size("hit_words") > 0).select("doc_id")),
    )
