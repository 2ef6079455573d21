"""Stupid Backoff scoring (Brants et al., 2007), implemented by joining exploded n-grams with count tables.

There is one count table per n-gram length, keyed and partitioned by a 64-bit hash. Scoring explodes
each block of documents into its distinct n-grams, joins them with the table per hash partition, and
shuffles the counts back to the block, where scores are summed per document. Both shuffles are
pre-aggregated per block, so even the most frequent word contributes only one row per block. No table
is ever broadcast or collected.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epitherm.llm.arrays import (
    GOLDEN_GAMMA,
    TextChunk,
    to_byte_buffer,
    mix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    find_runs,
    split_batches,
    iter_text_chunks,
    hash_words,
)
from epitherm.llm.corpus import prepare_corpus
from epitherm.llm.parcels import (
    PARCEL_ARROW_SCHEMA,
    PARCEL_SPARK_SCHEMA,
    ShuffleRoute,
    plan_shuffle_route,
)
from epitherm.llm.scratch import stored, tidies_up
from epitherm.operators.ranking import add_row_numbers

ORDER = 3
BACKOFF = 0.4
# Estimate used only to size the join partitions.
BYTES_PER_WORD = 6

_BLOCK_SCHEMA = "n_bytes long, doc_ids array<long>, texts array<binary>"
_SCORE_SCHEMA = "doc_id long, n_words long, n_backoffs long, log10_score double"


@dataclass(frozen=True)
class NgramCounts:
    """Counts for a corpus of ``n_words`` words; ``tables[n - 1]`` maps each n-word ``ngram`` hash to its ``count``."""

    tables: list[DataFrame]
    n_words: int


def _hash_ngrams(
    word_hashes: np.ndarray, word_counts: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and last-word position of every n-gram of ``length`` words within each document."""
    ends = concat_ranges(
        lengths_to_offsets(word_counts)[:-1] + length - 1,
        np.maximum(word_counts - length + 1, 0),
    )
    hashes = np.zeros(len(ends), np.uint64)
    for lag in range(length):
        hashes = hashes * GOLDEN_GAMMA + word_hashes[ends - lag]
    return mix64(hashes), ends


def _count_chunk_ngrams(chunk: TextChunk, length: int) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(_hash_ngrams(*hash_words(chunk), length)[0], return_counts=True)


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        yield pa.record_batch({"n_words": [len(hash_words(chunk)[0])]})


def _emit_partial_counts(
    batches: Iterable[pa.RecordBatch], length: int, route: ShuffleRoute
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        ngrams, counts = _count_chunk_ngrams(chunk, length)
        yield from route.pack(
            route.records(route.bucket_of(ngrams), ngram=ngrams, count=counts)
        )


def _merge_partial_counts(
    batches: Iterable[pa.RecordBatch], route: ShuffleRoute, min_count: int
) -> Iterator[pa.RecordBatch]:
    for bucket_batches in route.received(batches):
        ngrams = np.empty(0, np.uint64)
        counts = np.empty(0, np.int64)
        for records in bucket_batches:
            ngrams = np.append(ngrams, records["ngram"])
            counts = np.append(counts, records["count"])
            sort_idx = np.argsort(ngrams)
            run_starts = find_runs(ngrams := ngrams[sort_idx])[0]
            ngrams = ngrams[run_starts]
            counts = np.add.reduceat(counts[sort_idx], run_starts)
        is_frequent = counts >= min_count
        yield pa.record_batch(
            {"ngram": ngrams[is_frequent].view(np.int64), "count": counts[is_frequent]}
        )


def count_ngrams(
    docs: DataFrame, order: int = ORDER, min_count: int = 1
) -> NgramCounts:
    """Count all n-grams of up to ``order`` words, keeping those that occur at least ``min_count`` times.

    Text is split on ASCII whitespace with ASCII letters lowercased, and n-grams never cross document
    boundaries. Nulls and duplicate ids are handled as described in ``epitherm.llm``.
    """
    corpus = prepare_corpus(docs)
    n_words = (
        corpus.mapInArrow(_count_words, "n_words long").agg(F.sum("n_words")).first()[0]
        or 0
    )
    route = plan_shuffle_route(docs.sparkSession, n_words, ngram="u8", count="i4")
    tables = []
    for length in range(1, order + 1):
        partial_counts = corpus.sortWithinPartitions("doc_id").mapInArrow(
            partial(_emit_partial_counts, length=length, route=route),
            PARCEL_SPARK_SCHEMA,
        )
        merge_counts = partial(_merge_partial_counts, route=route, min_count=min_count)
        tables.append(
            stored(
                route.deliver(partial_counts).mapInArrow(
                    merge_counts, "ngram long, count long"
                )
            )
        )
    return NgramCounts(tables, n_words)


def _pack_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack documents into blocks of a few megabytes, one row per block."""
    for batch in split_batches(batches):
        list_columns = [
            pa.ListArray.from_arrays([0, len(batch)], column)
            for column in batch.columns
        ]
        n_bytes = pa.array([len(to_byte_buffer(batch["text"])[0])])
        yield pa.record_batch(
            [n_bytes, *list_columns], names=["n_bytes", "doc_ids", "texts"]
        )


def _unpack_blocks(
    blocks: pa.Table | pa.RecordBatch,
) -> Iterator[tuple[int, TextChunk]]:
    for block_id, doc_ids, block_texts in zip(
        blocks["bucket"], blocks["doc_ids"], blocks["texts"]
    ):
        yield block_id.as_py(), TextChunk(
            doc_ids.values.to_numpy(), *to_byte_buffer(block_texts.values)
        )


def _explode_ngrams(
    batches: Iterable[pa.RecordBatch], length: int, there: ShuffleRoute
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block_id, chunk in _unpack_blocks(batch):
            ngrams = _count_chunk_ngrams(chunk, length)[0]
            positions = np.arange(len(ngrams))
            yield from there.pack(
                there.records(
                    there.bucket_of(ngrams),
                    ngram=ngrams,
                    block=block_id,
                    place=positions,
                )
            )


def _join_ngram_counts(
    blocks: DataFrame,
    count_table: DataFrame,
    length: int,
    there: ShuffleRoute,
    return_route: ShuffleRoute,
) -> DataFrame:
    """Inner join the blocks' n-grams of one length with their count table, keying the results by source block."""

    def join_partition(exploded: pa.Table, counts: pa.Table) -> pa.Table:
        lookups = there.unpack(exploded.to_pylist())
        match_idx = pc.index_in(
            lookups["ngram"].astype(np.int64), counts["ngram"].combine_chunks()
        )
        matched = lookups.compress(match_idx.is_valid().to_numpy(zero_copy_only=False))
        matched_counts = counts["count"].take(match_idx.drop_null()).to_numpy()
        lookup_results = return_route.records(
            matched["block"],
            length=length,
            place=matched["place"],
            count=matched_counts,
        )
        return pa.Table.from_batches(
            return_route.pack(lookup_results), PARCEL_ARROW_SCHEMA
        )

    # Must match the hash partitioning in ShuffleRoute.bucket_of.
    bucket = F.shiftright(F.shiftrightunsigned("ngram", 32) * there.buckets, 32).cast(
        "int"
    )
    partitioned = count_table.withColumn("bucket", bucket).repartitionById(
        there.tasks, "bucket"
    )
    exploded = there.deliver(
        blocks.mapInArrow(
            partial(_explode_ngrams, length=length, there=there), PARCEL_SPARK_SCHEMA
        )
    )
    cogrouped = exploded.groupBy("bucket").cogroup(partitioned.groupBy("bucket"))
    return stored(cogrouped.applyInArrow(join_partition, PARCEL_SPARK_SCHEMA))


def _counts_by_position(
    word_hashes: np.ndarray,
    word_counts: np.ndarray,
    length: int,
    lookup_results: np.ndarray,
    leave_one_out: bool,
):
    """Return the count of the n-gram ending at each word, excluding its own document if ``leave_one_out``."""
    hashes, ends = _hash_ngrams(word_hashes, word_counts, length)
    sort_idx = np.argsort(hashes, kind="stable")
    hashes, ends = hashes[sort_idx], ends[sort_idx]
    run_lengths = find_runs(hashes)[1]
    model_counts = np.zeros(len(run_lengths), np.int64)
    ngram_counts = np.zeros(len(word_hashes), np.int64)
    model_counts[lookup_results["place"]] = lookup_results["count"]
    in_doc_counts = find_runs(hashes, lengths_to_segment_ids(word_counts)[ends])[1]
    ngram_counts[ends] = np.maximum(
        np.repeat(model_counts, run_lengths)
        - leave_one_out * np.repeat(in_doc_counts, in_doc_counts),
        0,
    )
    return ngram_counts


def _score_block(
    chunk: TextChunk,
    lookup_results: np.ndarray,
    order: int,
    n_words: int,
    backoff: float,
    leave_one_out: bool,
) -> dict:
    word_hashes, word_counts = hash_words(chunk)
    doc_idx = lengths_to_segment_ids(word_counts)
    word_positions = concat_ranges(0, word_counts)
    ngram_counts = _counts_by_position(
        word_hashes,
        word_counts,
        1,
        lookup_results.compress(lookup_results["length"] == 1),
        leave_one_out,
    )
    relative_freqs = (
        np.maximum(ngram_counts, 1)
        / np.maximum(n_words - leave_one_out * word_counts, 1)[doc_idx]
    )
    backoffs = (ngram_counts == 0).astype(np.int64)
    for length in range(2, order + 1):
        context_counts = np.roll(ngram_counts, 1)
        ngram_counts = _counts_by_position(
            word_hashes,
            word_counts,
            length,
            lookup_results.compress(lookup_results["length"] == length),
            leave_one_out,
        )
        np.divide(
            ngram_counts, context_counts, out=relative_freqs, where=ngram_counts > 0
        )
        backoffs = np.where(
            ngram_counts > 0, 0, backoffs + (word_positions >= length - 1)
        )
    scores = np.log10(relative_freqs) + backoffs * np.log10(backoff)
    return {
        "doc_id": chunk.ids,
        "n_words": word_counts,
        "n_backoffs": np.bincount(doc_idx, backoffs, len(word_counts)).astype(np.int64),
        "log10_score": np.bincount(doc_idx, scores, len(word_counts)).astype(
            np.float64
        ),
    }


def score_documents(
    docs: DataFrame,
    model: NgramCounts,
    backoff: float = BACKOFF,
    counted_in_model: bool = False,
) -> DataFrame:
    """Compute each document's ``n_words``, ``n_backoffs``, total ``log10_score`` and per-word ``perplexity``.

    A word's score is the count of its longest known n-gram divided by the count of that n-gram's
    context, multiplied by ``backoff`` for each context word dropped. The first words of a document
    use a shorter context without penalty, and an out-of-vocabulary word backs off once more, to a
    count of one. Set ``counted_in_model`` if the model was built from these documents, to subtract
    each document's own n-grams from the counts.

    A null text, or one without words, scores 0 and has null perplexity. Null and duplicate ids are
    handled as described in ``epitherm.llm``.
    """
    spark = docs.sparkSession
    order = len(model.tables)
    n_words = model.n_words

    def score_cogroup(block: pa.Table, packed_results: pa.Table) -> pa.Table:
        (_, chunk), lookup_results = next(_unpack_blocks(block)), return_route.unpack(
            packed_results.to_pylist()
        )
        return pa.table(
            _score_block(
                chunk, lookup_results, order, n_words, backoff, counted_in_model
            )
        )

    numbered = add_row_numbers(
        prepare_corpus(docs).mapInArrow(_pack_blocks, _BLOCK_SCHEMA), "bucket", stored
    )
    blocks = numbered.withColumn("bucket", (F.col("bucket") - 1).cast("int"))
    block_count, n_bytes = blocks.agg(
        F.count("*"), F.coalesce(F.sum("n_bytes"), F.lit(0))
    ).first()
    return_route = plan_shuffle_route(
        spark, block_count, 1, length="i1", place="i4", count="i8"
    )
    joined = []
    for length, count_table in enumerate(model.tables, 1):
        larger_side_rows = max(n_bytes // BYTES_PER_WORD, count_table.count())
        lookup_route = plan_shuffle_route(
            spark, larger_side_rows, ngram="u8", block="i4", place="i4"
        )
        joined.append(
            _join_ngram_counts(blocks, count_table, length, lookup_route, return_route)
        )

    grouped_results = return_route.deliver(reduce(DataFrame.union, joined)).groupBy(
        "bucket"
    )
    grouped_blocks = blocks.repartitionById(return_route.tasks, "bucket").groupBy(
        "bucket"
    )
    scores = grouped_blocks.cogroup(grouped_results).applyInArrow(
        score_cogroup, _SCORE_SCHEMA
    )
    return scores.withColumn(
        "perplexity", F.pow(10, -F.try_divide("log10_score", "n_words"))
    )


@tidies_up
def score_against_the_rest(
    docs: DataFrame, order: int = ORDER, backoff: float = BACKOFF
) -> DataFrame:
    """Compute leave-one-out scores with ``score_documents``, using the counts from all other documents.

    An n-gram that occurs once appears in no other document, so pruning singletons from the count
    tables does not affect the scores.
    """
    return score_documents(
        docs, count_ngrams(docs, order, min_count=2), backoff, counted_in_model=True
    )
