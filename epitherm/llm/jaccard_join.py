"""Cluster near-duplicate documents with an exact Jaccard similarity join on word shingles.

1. Documents with identical shingle sets are reduced to one representative.
2. Sketch cells are joined within size bands. By the pigeonhole principle, linked (similar) documents
   share a cell even after each drops its most frequent cells, which is where boilerplate ends up.
3. Documents that share a cell are neighbours. Neighbourhoods are split into tiles of bounded size,
   in which links are verified. When clustering, a tile emits class merges rather than document pairs.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epitherm.llm.arrays import (
    TextChunk,
    mix64,
    lengths_to_offsets,
    split_batches,
    iter_text_chunks,
    texts_of,
)
from epitherm.llm.components import connected_components
from epitherm.llm.corpus import (
    deduplicate_by_key,
    broadcast_if_small,
    prepare_corpus,
    anti_join_docs,
)
from epitherm.llm.parity_sketch import Similarity, cell_postings, find_links_in_tile
from epitherm.llm.scratch import stored, tidies_up
from epitherm.llm.shared_keys import find_shared_postings
from epitherm.operators.joins import lookup_join
from epitherm.session import get_parallel_task_count

NEAR_DUPLICATE_SIMILARITY = Similarity(shingle_words=5, percent=75)
# Cells that occur in at most this many sketches are treated as equally rare.
RARE_CELL = 8
SLICE_BYTES = 2 << 20
MIN_SLICE_BYTES = 256 << 10
# Overhead added to each text's size, so that the number of documents per slice is also bounded.
BYTES_PER_DOCUMENT = 2_000

_SET_KEYS = ["n_shingles", "digest_low", "digest_high"]
_TILE_KEYS = ["pivot", "row", "column"]
_LINK_COLUMNS = ["doc_id", "other_id", "jaccard"]


def _digest_shingle_sets(
    batches: Iterable[pa.RecordBatch], similarity: Similarity
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        hashes, sizes = similarity.shingle_hashes(chunk)
        hash_sums = [
            np.diff(lengths_to_offsets(terms.view(np.int64))[lengths_to_offsets(sizes)])
            for terms in (hashes, mix64(hashes))
        ]
        yield pa.record_batch(
            [chunk.ids, sizes, *hash_sums], names=["doc_id", *_SET_KEYS]
        )


def _group_identical_sets(corpus: DataFrame, similarity: Similarity) -> DataFrame:
    """Return each document's shingle count and ``class_id``, the smallest id with the same 128-bit set digest."""
    schema = ", ".join(f"{name} long" for name in ["doc_id", *_SET_KEYS])
    digests = stored(
        corpus.mapInArrow(partial(_digest_shingle_sets, similarity=similarity), schema)
    )
    groups = (
        digests.filter("n_shingles > 0")
        .groupBy(*_SET_KEYS)
        .agg(F.min("doc_id").alias("first"), F.count("*").alias("size"))
    )
    duplicate_groups = stored(groups.filter("size > 1"))
    return lookup_join(
        digests, duplicate_groups, _SET_KEYS, duplicate_groups.count()
    ).selectExpr("doc_id", "n_shingles", "coalesce(first, doc_id) AS class_id")


def _build_neighbourhoods(
    corpus: DataFrame, shingle_sets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return (``pivot``, ``doc_id``) rows such that any two linked set representatives share a pivot.

    A cell's pivot is the smallest id among the documents containing it, so the many cells shared
    by a cluster collapse into one neighbourhood.
    """
    representatives = anti_join_docs(corpus, shingle_sets.filter("class_id != doc_id"))
    total_shingles = shingle_sets.agg(F.sum("n_shingles")).first()[0] or 0
    postings = find_shared_postings(
        representatives,
        partial(cell_postings, similarity=similarity),
        ["band", "spare"],
        total_shingles,
    )
    frequent_cells = stored(
        postings.groupBy("key").count().filter(F.col("count") > RARE_CELL)
    )
    frequency_window = Window.partitionBy("doc_id", "band").orderBy(
        F.desc_nulls_last("count"), "key"
    )
    with_counts = lookup_join(postings, frequent_cells, ["key"], frequent_cells.count())
    ranked = with_counts.withColumn("rank", F.row_number().over(frequency_window))
    filtered_postings = stored(ranked.filter("rank > spare").select("key", "doc_id"))
    id_bounds = filtered_postings.groupBy("key").agg(
        F.min("doc_id").alias("pivot"), F.max("doc_id").alias("last")
    )
    pivots = stored(id_bounds.filter("pivot < last").drop("last"))
    return stored(
        filtered_postings.join(pivots, "key").select("pivot", "doc_id").distinct()
    )


def _select_candidates(corpus: DataFrame, members: DataFrame) -> DataFrame:
    """Return the documents that have neighbours, with their text, its ``weight`` and their smallest ``pivot``.

    ``origin`` is two hops further up the pivot chain, and is shared by nearly all of a near-duplicate cluster.
    """
    min_pivots = stored(members.groupBy("doc_id").agg(F.min("pivot").alias("pivot")))
    ancestors = min_pivots.join(min_pivots.toDF("pivot", "above"), "pivot").join(
        min_pivots.toDF("above", "origin"), "above"
    )
    doc_pivots = stored(ancestors.drop("above"))
    weight = F.octet_length("text").cast("long") + BYTES_PER_DOCUMENT
    return stored(
        corpus.join(broadcast_if_small(doc_pivots), "doc_id").withColumn(
            "weight", weight
        )
    )


def _iter_tiles(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[TextChunk, np.ndarray, int]]:
    """Yield the texts, class ids and probe count (documents in the row slice) of each tile with multiple classes."""
    rows = (row for batch in split_batches(batches) for row in batch.to_pylist())
    for _, tile_rows in groupby(rows, itemgetter(*_TILE_KEYS)):
        tile = pa.RecordBatch.from_pylist(list(tile_rows))
        if len(tile["class_id"].unique()) > 1:
            yield texts_of(tile), tile["class_id"].to_numpy(), tile["probes"].true_count


def _merge_classes(
    batches: Iterable[pa.RecordBatch], similarity: Similarity
) -> Iterator[pa.RecordBatch]:
    for tile, old_classes, n_probes in _iter_tiles(batches):
        new_classes = old_classes.copy()
        for doc, other, _ in find_links_in_tile(
            tile, new_classes, n_probes, similarity
        ):
            smaller, larger = sorted(new_classes[[doc, other]])
            new_classes[new_classes == larger] = smaller
        if len(
            merges := np.unique(
                np.column_stack([old_classes, new_classes])[old_classes != new_classes],
                axis=0,
            )
        ):
            yield pa.record_batch(list(merges.T), names=["node", "root"])


def _emit_links(
    batches: Iterable[pa.RecordBatch], similarity: Similarity
) -> Iterator[pa.RecordBatch]:
    for tile, classes, n_probes in _iter_tiles(batches):
        if links := list(find_links_in_tile(tile, classes, n_probes, similarity)):
            *pair_indices, scores = zip(*links)
            yield pa.record_batch(
                [*np.sort(tile.ids[np.array(pair_indices)], axis=0), list(scores)],
                names=_LINK_COLUMNS,
            )


def _repartition_by_tile(tiled_docs: DataFrame) -> DataFrame:
    """Co-locate the rows of each tile, which compares the documents of slice ``row`` with those of slice ``column``."""
    tiles = tiled_docs.select(
        *_TILE_KEYS,
        (F.col("slice") == F.col("row")).alias("probes"),
        "doc_id",
        "class_id",
        "text",
    )
    repartitioned = tiles.repartition(
        get_parallel_task_count(tiled_docs.sparkSession), *_TILE_KEYS
    )
    return repartitioned.sortWithinPartitions(*_TILE_KEYS, F.desc("probes"), "doc_id")


def _find_class_merges(tiled_docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Map each class to the smallest class it is connected to within a tile, omitting unchanged classes."""
    return stored(
        _repartition_by_tile(tiled_docs).mapInArrow(
            partial(_merge_classes, similarity=similarity), "node long, root long"
        )
    )


def _apply_class_merges(df: DataFrame, merges: DataFrame) -> DataFrame:
    class_mapping = merges.toDF("class_id", "root")
    return (
        df.join(class_mapping, "class_id", "left")
        .withColumn("class_id", F.coalesce("root", "class_id"))
        .drop("root")
    )


def _init_singleton_classes(candidates: DataFrame) -> DataFrame:
    return candidates.selectExpr("doc_id", "weight", "doc_id AS class_id")


def _balanced_slice_bytes(candidates: DataFrame, max_bytes: int) -> int:
    """Return the slice size, reduced below ``max_bytes`` if there would be too few slices to keep all tasks busy."""
    bytes_per_task = (
        candidates.agg(F.sum("weight")).first()[0] or 0
    ) // get_parallel_task_count(candidates.sparkSession)
    return min(max_bytes, max(bytes_per_task, MIN_SLICE_BYTES))


def _slice_id(n_slices: Column | str) -> Column:
    return F.pmod(F.xxhash64("doc_id"), n_slices)


def _precluster_candidates(
    candidates: DataFrame, similarity: Similarity, slice_bytes: int
) -> DataFrame:
    """Group linked documents into classes at linear cost, comparing each with only one slice of its ``origin``.

    One document per class advances to the next round, as long as that halves the slice count of a
    multi-slice origin. A huge near-duplicate cluster thus becomes one class in a logarithmic number of rounds.
    """
    classes = _init_singleton_classes(candidates)
    candidates = candidates.withColumn("pivot", F.col("origin"))
    slices_needed = F.ceil(F.sum("weight") / slice_bytes).alias("slices")
    slice_counts = stored(candidates.groupBy("pivot").agg(slices_needed))
    while True:
        tiled_docs = candidates.join(slice_counts, "pivot").withColumns(
            dict.fromkeys(["slice", "row", "column"], _slice_id("slices"))
        )
        merges = _find_class_merges(
            tiled_docs.withColumn("class_id", F.col("doc_id")), similarity
        )
        classes = _apply_class_merges(classes, merges)
        multi_slice_pivots = slice_counts.filter("slices > 1").toDF("pivot", "before")
        if multi_slice_pivots.isEmpty():
            return stored(classes)
        candidates = anti_join_docs(candidates, merges.selectExpr("node AS doc_id"))
        new_slice_counts = (
            candidates.groupBy("pivot")
            .agg(slices_needed)
            .join(multi_slice_pivots, "pivot")
        )
        slice_counts = stored(
            new_slice_counts.filter("2 * slices <= before").drop("before")
        )


def _build_comparison_tiles(
    members: DataFrame, classes: DataFrame, candidates: DataFrame, slice_bytes: int
) -> DataFrame:
    """Build tiles that cover all pairs of neighbours, except pairs within a neighbourhood's largest class.

    A large cluster has many overlapping neighbourhoods, so each is first merged into that of its pivot's pivot.
    """
    remapped = members.join(
        candidates.selectExpr("doc_id AS pivot", "pivot AS home"), "pivot"
    )
    members = stored(
        remapped.selectExpr("home AS pivot", "doc_id")
        .distinct()
        .join(classes, "doc_id")
    )
    class_weights = members.groupBy("pivot", "class_id").agg(
        F.sum("weight").alias("weight")
    )
    slice_counts = class_weights.groupBy("pivot").agg(
        F.max(F.struct("weight", "class_id")).class_id.alias("main_class"),
        F.ceil(F.max("weight") / slice_bytes).alias("main_slices"),
        F.ceil((F.sum("weight") - F.max("weight")) / slice_bytes).alias("other_slices"),
    )
    in_main_class = F.col("class_id") == F.col("main_class")
    slice_col = F.col("slice")
    slice_id = F.when(
        in_main_class, F.col("other_slices") + _slice_id("main_slices")
    ).otherwise(_slice_id("other_slices"))
    slices_to_compare = F.col("other_slices") + F.when(in_main_class, 0).otherwise(
        F.col("main_slices")
    )
    return (
        members.join(stored(slice_counts.filter("other_slices > 0")), "pivot")
        .join(candidates.select("doc_id", "text"), "doc_id")
        .withColumn("slice", slice_id)
        .withColumn("met", F.explode(F.sequence(F.lit(0), slices_to_compare - 1)))
        .withColumns(
            {"row": F.least(slice_col, "met"), "column": F.greatest(slice_col, "met")}
        )
    )


@tidies_up
def find_near_copies(
    docs: DataFrame,
    similarity: Similarity = NEAR_DUPLICATE_SIMILARITY,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Return each document's ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer words than a shingle
    forms one shingle; a null or blank text has no shingles and no links. See the package documentation
    for other input edge cases. There are no false negatives, and each link is verified against the
    actual words. A task holds two slices of up to about ``slice_bytes`` at a time.
    """
    corpus = prepare_corpus(docs)
    shingle_sets = _group_identical_sets(corpus, similarity)
    members = _build_neighbourhoods(corpus, shingle_sets, similarity)
    candidates = _select_candidates(corpus, members)
    slice_bytes = _balanced_slice_bytes(candidates, slice_bytes)
    classes = _precluster_candidates(candidates, similarity, slice_bytes)
    components = connected_components(
        _find_class_merges(
            _build_comparison_tiles(members, classes, candidates, slice_bytes),
            similarity,
        )
    )

    class_mapping = stored(
        _apply_class_merges(classes, components)
        .filter("class_id != doc_id")
        .select("doc_id", "class_id")
    )
    return lookup_join(
        shingle_sets,
        class_mapping.toDF("class_id", "root"),
        ["class_id"],
        class_mapping.count(),
    ).selectExpr("doc_id", "n_shingles", "coalesce(root, class_id) AS component_id")


def find_links(
    docs: DataFrame,
    similarity: Similarity = NEAR_DUPLICATE_SIMILARITY,
    slice_bytes: int = SLICE_BYTES,
) -> tuple[DataFrame, DataFrame]:
    """Return each document's representative and all similar pairs. Input is handled as in ``find_near_copies``.

    The first DataFrame has each ``doc_id`` with its ``n_shingles`` and ``class_id``, the smallest id
    with the same shingle set. The second has one row per linked pair of representatives: ``doc_id``,
    the larger ``other_id`` and their ``jaccard`` similarity. It grows quadratically with the size of a
    near-duplicate cluster, so use ``find_near_copies`` if only the clusters are needed.
    """
    corpus = prepare_corpus(docs)
    shingle_sets = _group_identical_sets(corpus, similarity)
    members = _build_neighbourhoods(corpus, shingle_sets, similarity)
    candidates = _select_candidates(corpus, members)
    tiles = _build_comparison_tiles(
        members, _init_singleton_classes(candidates), candidates, slice_bytes
    )
    emit_links = partial(_emit_links, similarity=similarity)
    return (
        shingle_sets,
        _repartition_by_tile(tiles)
        .mapInArrow(emit_links, "doc_id long, other_id long, jaccard double")
        .distinct(),
    )


@tidies_up
def drop_near_copies(
    docs: DataFrame, similarity: Similarity = NEAR_DUPLICATE_SIMILARITY
) -> DataFrame:
    """Keep only the row of ``docs`` with the smallest id in each near-duplicate cluster."""
    duplicates = find_near_copies(docs, similarity).filter("component_id != doc_id")
    return anti_join_docs(deduplicate_by_key(docs), stored(duplicates.select("doc_id")))
