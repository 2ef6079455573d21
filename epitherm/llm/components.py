"""Connected components of a graph represented as an edge list DataFrame."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epitherm.llm.scratch import stored, tidies_up

EDGES_PER_TASK = 1_000_000


def _contract_local_edges(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Contract a partition's edges into star graphs with the same connectivity."""
    if batches := list(batches):
        edges = pa.Table.from_batches(batches)
        nodes, endpoints = np.unique(
            [edges["node"].to_numpy(), edges["root"].to_numpy()], return_inverse=True
        )
        roots = np.arange(len(nodes))
        endpoints = endpoints.reshape(2, -1)
        while (roots[endpoints[0]] != roots[endpoints[1]]).any():
            np.minimum.at(
                roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0)
            )
            while (roots != roots[roots]).any():
                roots = roots[roots]
        is_leaf = nodes != nodes[roots]
        yield pa.record_batch({"node": nodes[is_leaf], "root": nodes[roots[is_leaf]]})


def _is_star_forest(edges: DataFrame) -> bool:
    roles = edges.selectExpr("node", "1 AS as_leaf").union(
        edges.selectExpr("root", "0")
    )
    return (
        roles.groupBy("node")
        .agg(F.expr("max(as_leaf) = 1 AND count(*) > 1 AS inside"))
        .filter("inside")
        .isEmpty()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum node in its neighborhood."""
    min_neighbors = stored(
        edges.groupBy("node").agg(F.min("root")).toDF("root", "smallest")
    )
    return (
        edges.join(min_neighbors, "root", "left")
        .selectExpr("node", "coalesce(smallest, root) AS root")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the minimum node among them."""
    min_neighbors = stored(edges.groupBy("node").agg(F.min("root").alias("smallest")))
    neighbor_edges = (
        edges.join(min_neighbors, "node")
        .filter("root != smallest")
        .select("root", "smallest")
    )
    return min_neighbors.union(neighbor_edges).toDF("node", "root").distinct()


@tidies_up
def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest id in its connected component.

    ``edges`` must be a materialized DataFrame with two id columns. It is hash-partitioned and each
    partition is contracted locally. Large-star and small-star steps (Kiveris et al., 2014) then merge
    components across partitions; they aggregate before shuffling, and Spark splits the skewed joins
    caused by high-degree nodes.
    """
    partitioned = (
        edges.toDF("node", "root")
        .distinct()
        .repartition(edges.count() // edges_per_task + 1, "node", "root")
    )
    edges = stored(
        partitioned.mapInArrow(_contract_local_edges, "node long, root long")
    )
    while not _is_star_forest(edges):
        edges = stored(_small_star(stored(_large_star(edges))))
    return edges
