"""Exact deduplication by merging sorted runs of digests up a binomial tree.

The digest space is range-partitioned into lanes, each with its own tree, so every root holds a
bounded fraction of the corpus. Input partitions are the leaves. In round ``r``, every node with bit
``r`` set sends its runs to the node with that bit cleared, which merges them and keeps one entry per
text. This avoids skew: even a text with millions of duplicates is a single entry per run from the start.
"""

import heapq
import struct
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epitherm.llm.corpus import (
    deduplicate_by_key,
    broadcast_if_small,
    prepare_corpus,
    anti_join_docs,
)
from epitherm.llm.scratch import stored, tidies_up
from epitherm.operators.joins import lookup_join
from epitherm.session import get_parallel_task_count

ENTRIES_PER_LANE = 500_000

# Fields: SHA-256, byte length and an independent hash (both verify a match), running minimum rank, running count.
_ENTRY_FORMAT = "<32sqqqq"
_DEDUP_KEYS = ["digest", "n_bytes", "witness"]
_RUN_SCHEMA = "lane long, node long, run binary"
_GROUP_SCHEMA = (
    "digest binary, n_bytes long, witness long, best_rank long, group_size long"
)


def _deduplicate_entries(entries: Iterable[tuple]) -> Iterator[tuple]:
    """Reduce sorted entries to one per text, keeping the minimum rank and summing the counts."""
    for _, group in groupby(entries, key=lambda entry: entry[:3]):
        *key_and_rank, count = next(group)
        yield *key_and_rank, count + sum(entry[4] for entry in group)


def _serialize_run(entries: Iterable[tuple]) -> bytes:
    return b"".join(
        struct.pack(_ENTRY_FORMAT, *entry) for entry in _deduplicate_entries(entries)
    )


def _build_leaf_runs(
    batches: Iterable[pa.RecordBatch], lanes: int
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        entries = sorted(
            zip(
                *(batch[name].to_pylist() for name in [*_DEDUP_KEYS, "rank"]),
                [1] * len(batch),
            )
        )
        by_lane = groupby(
            entries, key=lambda entry: int.from_bytes(entry[0][:8]) * lanes >> 64
        )
        node = batch["node"][0].as_py()
        yield pa.RecordBatch.from_pylist(
            [
                {"lane": lane, "node": node, "run": _serialize_run(group)}
                for lane, group in by_lane
            ]
        )


def _merge_node_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge each node's runs, compacting early whenever the pending entries exceed ``ENTRIES_PER_LANE``."""

    def merge_runs(runs: list[bytes]) -> bytes:
        return _serialize_run(
            heapq.merge(*(struct.iter_unpack(_ENTRY_FORMAT, run) for run in runs))
        )

    rows = (row for batch in batches for row in batch.to_pylist())
    for (lane, node), node_rows in groupby(
        rows, key=lambda row: (row["lane"], row["node"])
    ):
        runs, n_pending = [], 0
        for row in node_rows:
            runs.append(row["run"])
            n_pending += len(row["run"]) // struct.calcsize(_ENTRY_FORMAT)
            if n_pending > ENTRIES_PER_LANE:
                runs, n_pending = [merge_runs(runs)], 0
        yield pa.record_batch(
            {"lane": [lane], "node": [node], "run": [merge_runs(runs)]}
        )


def _emit_duplicate_groups(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for root in _merge_node_runs(batches):
        if groups := [
            entry
            for entry in struct.iter_unpack(_ENTRY_FORMAT, root["run"][0].as_py())
            if entry[4] > 1
        ]:
            yield pa.record_batch(
                list(map(list, zip(*groups))),
                names=[*_DEDUP_KEYS, "best_rank", "group_size"],
            )


def _tree_merge_digests(digests: DataFrame, lanes: int, rounds: int) -> DataFrame:
    """Return one row per duplicated text, with its minimum rank and occurrence count."""
    n_partitions = get_parallel_task_count(digests.sparkSession)
    leaves = digests.select(
        *_DEDUP_KEYS, "rank", (F.spark_partition_id() % 2**rounds).alias("node")
    )
    runs = leaves.mapInArrow(partial(_build_leaf_runs, lanes=lanes), _RUN_SCHEMA)
    for bit in range(rounds):
        parent_runs = runs.withColumn("node", F.col("node").bitwiseAND(~(1 << bit)))
        shuffled = parent_runs.repartition(
            n_partitions, "lane", "node"
        ).sortWithinPartitions("lane", "node")
        runs = (
            shuffled.mapInArrow(_emit_duplicate_groups, _GROUP_SCHEMA)
            if bit == rounds - 1
            else shuffled.mapInArrow(_merge_node_runs, _RUN_SCHEMA)
        )
    return runs


def _verify_duplicate_bytes(corpus: DataFrame, duplicates: DataFrame) -> None:
    """Raise unless all texts in each group are byte-identical. Each task shuffles only two texts per group."""
    members = corpus.join(
        broadcast_if_small(duplicates.select("doc_id", "keep_id")), "doc_id"
    )
    collision = (
        members.groupBy("keep_id")
        .agg((F.min("text") != F.max("text")).alias("mixed"))
        .filter("mixed")
        .first()
    )
    if collision:
        raise RuntimeError(
            f"Document {collision.keep_id} shares its SHA-256 digest with a different text"
        )


@tidies_up
def find_exact_copies(
    docs: DataFrame, keep_largest_id: bool = False, rounds: int = 3
) -> DataFrame:
    """Map every document to the id to keep for its text: the smallest, or the largest if ``keep_largest_id``.

    Texts are compared byte for byte, and null is treated as empty. See the package documentation
    for other input edge cases. The tree has ``2 ** rounds`` leaves per lane. Returns ``doc_id``,
    ``keep_id``, ``group_size``, ``kept`` and the text's SHA-256 ``digest``.
    """
    if rounds < 1:
        raise ValueError("The merge tree needs at least one round")
    # The tree keeps the minimum rank; bitwise NOT reverses the id order and is its own inverse.
    rank_transform = F.bitwise_not if keep_largest_id else F.col
    corpus = prepare_corpus(docs)
    digests = stored(
        corpus.select(
            "doc_id",
            F.unhex(F.sha2("text", 256)).alias("digest"),
            F.octet_length("text").cast("long").alias("n_bytes"),
            F.xxhash64("text").alias("witness"),
        )
    )
    lanes = max(
        get_parallel_task_count(docs.sparkSession),
        digests.count() // ENTRIES_PER_LANE + 1,
    )
    duplicate_groups = stored(
        _tree_merge_digests(
            digests.withColumn("rank", rank_transform("doc_id")), lanes, rounds
        )
    )
    keep_id = F.coalesce(rank_transform("best_rank"), "doc_id")
    dedup_results = stored(
        lookup_join(
            digests, duplicate_groups, _DEDUP_KEYS, duplicate_groups.count()
        ).select(
            "doc_id",
            keep_id.alias("keep_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
            (keep_id == F.col("doc_id")).alias("kept"),
            "digest",
        )
    )
    _verify_duplicate_bytes(corpus, dedup_results.filter("group_size > 1"))
    return dedup_results


def drop_exact_duplicates(docs: DataFrame, keep_largest_id: bool = False) -> DataFrame:
    """Return one row of ``docs`` per distinct text, preserving all columns."""
    return anti_join_docs(
        deduplicate_by_key(docs),
        find_exact_copies(docs, keep_largest_id).filter("NOT kept"),
    )
