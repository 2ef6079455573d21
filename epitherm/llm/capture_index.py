"""Build a web archive capture index, globally ordered by URL key and timestamp with an external merge sort."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epitherm.llm.arrays import find_runs
from epitherm.llm.scratch import stored, tidies_up
from epitherm.operators.ranking import add_row_numbers
from epitherm.session import get_parallel_task_count

CAPTURES_PER_RANGE = 200_000

# The last three keys break ties to give a total order, so one URL's captures can span range partitions.
_SORT_KEYS = ["url_key", "timestamp", "record_id", "file", "offset"]


def url_key(url: Column) -> Column:
    """A URL as archives sort it: ``https://www.Example.org/a?y=1&x=2#b`` is ``org,example)/a?x=2&y=1``."""
    stripped_url = F.regexp_replace(
        F.lower(url), r"(?s)^[a-z][a-z0-9+.-]*://([^/?#]*@)?(www\d*\.)?|#.*", ""
    )
    url_pattern = r"(?s)^([^/?:]*)(?::80|:443|([^/?]*))(?=[/?]|\z)/?([^?]*)\??(.*)"
    host, port, path, query = (
        F.regexp_extract(stripped_url, url_pattern, group) for group in range(1, 5)
    )
    sorted_query = F.when(
        query != "",
        F.concat(F.lit("?"), F.array_join(F.sort_array(F.split(query, "&")), "&")),
    )
    return F.concat_ws(
        "",
        F.array_join(F.reverse(F.split(host, r"\.")), ","),
        port,
        F.lit(")/"),
        path,
        sorted_query,
    )


def merge_runs(sorted_runs: Sequence[Iterable[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs with a loser tree, using one comparison per level for each entry (Knuth, TAOCP 5.4.1).

    Each internal node stores the run that lost its comparison. When the winning run advances, its
    next entry is compared only with the losers on the path from its leaf to the root.
    """
    readers = [iter(run) for run in sorted_runs]
    heads = [next(reader, None) for reader in readers]
    n_leaves = len(readers)

    def sorts_before(run: int, other: int) -> bool:
        return heads[run] is not None and (
            heads[other] is None or heads[run] < heads[other]
        )

    losers = [0] * n_leaves
    winners = [0] * n_leaves + list(range(n_leaves))
    for node in range(n_leaves - 1, 0, -1):
        left = winners[2 * node]
        right = winners[2 * node + 1]
        winners[node], losers[node] = (
            (right, left) if sorts_before(right, left) else (left, right)
        )
    winner = winners[1] if n_leaves else None
    while n_leaves and heads[winner] is not None:
        yield heads[winner]
        heads[winner], node = next(readers[winner], None), n_leaves + winner
        while node := node // 2:
            if sorts_before(losers[node], winner):
                winner, losers[node] = losers[node], winner


def _merge_range(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the slices of all sorted runs in one range partition. Each run's rows must be contiguous."""
    if batches := list(batches):
        captures = pa.Table.from_batches(batches)
        entries = list(
            zip(
                *(captures[name].to_pylist() for name in _SORT_KEYS),
                range(len(captures)),
            )
        )
        slices = [
            entries[start : start + count]
            for start, count in zip(*find_runs(captures["run"].to_numpy()))
        ]
        yield from captures.take(
            np.array([entry[-1] for entry in merge_runs(slices)], np.int64)
        ).to_batches()


@tidies_up
def build_capture_index(
    records: DataFrame, captures_per_range: int = CAPTURES_PER_RANGE
) -> DataFrame:
    """Build a sorted capture index, without payloads, from the output of ``read_archives``.

    Each task writes its partition to shared storage as a sorted run. The runs are range-partitioned
    into about ``captures_per_range`` rows per partition, and each partition merges its slices of all
    runs. ``position`` is the 1-based global row number by ``url_key`` and 14-digit ``timestamp``, with
    ties broken by record id, file and offset; ``capture_number`` is the row number within a URL key.
    Records without a URL are dropped, and missing dates sort first.
    """
    captures = (
        records.filter("url IS NOT NULL")
        .drop("payload")
        .fillna("", ["record_id", "date"])
    )
    timestamp = F.substring(F.regexp_replace("date", r"\D", ""), 1, 14)
    keyed = captures.withColumns(
        {"url_key": url_key(F.col("url")), "timestamp": timestamp}
    )
    run_columns = {
        "run": F.spark_partition_id(),
        "place": F.monotonically_increasing_id(),
    }
    sorted_runs = stored(
        keyed.sortWithinPartitions(*_SORT_KEYS).withColumns(run_columns)
    )

    n_partitions = max(
        get_parallel_task_count(records.sparkSession),
        sorted_runs.count() // captures_per_range + 1,
    )
    slices = sorted_runs.repartitionByRange(
        n_partitions, *_SORT_KEYS
    ).sortWithinPartitions("place")
    index = add_row_numbers(
        slices.mapInArrow(_merge_range, slices.schema).drop(*run_columns),
        "position",
        stored,
    )
    first_positions = stored(
        index.groupBy("url_key").agg(F.min("position").alias("first"))
    )
    capture_number = F.col("position") - F.col("first") + 1
    return (
        index.join(first_positions, "url_key")
        .withColumn("capture_number", capture_number)
        .drop("first")
    )
