"""Shuffle tiny records (a few bytes each, one per word in the corpus) as compressed blocks, or parcels.

Storing each record as its own row would cost several times its size. Each task therefore serializes
all records for a bucket into a single binary value, and Spark shuffles those values instead.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from epitherm.llm.arrays import find_runs
from epitherm.session import get_parallel_task_count

PARCEL_SPARK_SCHEMA = "bucket int, records int, parcel binary"
PARCEL_ARROW_SCHEMA = pa.schema(
    {"bucket": pa.int32(), "records": pa.int32(), "parcel": pa.binary()}
)
RECORDS_PER_BUCKET = 1_000_000
LOAD_BYTES = 32 << 20
FAN_OUT = 1024


class ShuffleRoute:
    """Routes records with the given NumPy ``fields`` to ``num_buckets`` buckets across ``num_tasks`` tasks.

    A task writes at most ``fan_out`` parcels at a time, so parcels stay large regardless of the
    bucket count. With more buckets than that, records are first shuffled to a bucket range and then
    repartitioned within it. Map tasks must read rows in a fixed order so that retries are deterministic.
    """

    def __init__(self, num_buckets: int, num_tasks: int, fan_out: int, **fields: str):
        self.buckets, self.tasks = num_buckets, num_tasks
        self.dtype = np.dtype([("bucket", "i4"), *fields.items()])
        self._spans = [1]
        while self._spans[0] * fan_out < num_buckets:
            self._spans.insert(0, self._spans[0] * fan_out)

    def bucket_of(self, hashes: np.ndarray) -> np.ndarray:
        """Map unsigned 64-bit hashes to buckets by range partitioning their upper 32 bits."""
        return ((hashes >> 32) * np.uint64(self.buckets) >> 32).astype(np.int32)

    def records(self, bucket: np.ndarray, **columns: np.ndarray | int) -> np.ndarray:
        """Build a structured array of records from columns. Omitted fields default to zero."""
        records = np.zeros(len(bucket), self.dtype)
        for name, values in {"bucket": bucket, **columns}.items():
            records[name] = values
        return records

    def pack(self, records: np.ndarray, hop: int = 0) -> Iterator[pa.RecordBatch]:
        """Serialize records into ``PARCEL_SPARK_SCHEMA`` rows, byte-transposed so unused high bytes compress away."""
        span = self._spans[hop]
        codec = pa.Codec("zstd", 1)
        rows = []
        targets = (records["bucket"] // span).astype(np.min_scalar_type(self.buckets))
        order = np.argsort(targets, kind="stable")
        byte_matrix = (
            records.view(np.uint8).reshape(-1, self.dtype.itemsize).take(order, axis=0)
        )
        for start, count in zip(*find_runs(targets[order])):
            parcel = codec.compress(
                np.ascontiguousarray(byte_matrix[start : start + count].T).ravel(),
                asbytes=True,
            )
            bucket = int(targets[order[start]]) * span + crc32(parcel) % span
            rows.append((bucket, count, parcel))
        if rows:
            yield pa.record_batch(list(zip(*rows)), schema=PARCEL_ARROW_SCHEMA)

    def unpack(self, parcels: Iterable[dict]) -> np.ndarray:
        """Deserialize ``PARCEL_SPARK_SCHEMA`` rows into a structured array of records."""
        parcels, record_size, codec, offset = (
            list(parcels),
            self.dtype.itemsize,
            pa.Codec("zstd"),
            0,
        )
        byte_matrix = np.empty(
            (sum(row["records"] for row in parcels), record_size), np.uint8
        )
        for row in parcels:
            byte_planes = np.frombuffer(
                codec.decompress(row["parcel"], row["records"] * record_size), np.uint8
            )
            byte_matrix[offset : offset + row["records"]] = byte_planes.reshape(
                record_size, -1
            ).T
            offset += row["records"]
        return byte_matrix.ravel().view(self.dtype)

    def deliver(self, parcels_df: DataFrame) -> DataFrame:
        """Shuffle parcels, in one or more stages, to the partition that owns their records' bucket."""
        for hop in range(1, len(self._spans)):
            shuffled_df = parcels_df.repartitionById(
                self.tasks, "bucket"
            ).sortWithinPartitions("bucket", "parcel")
            parcels_df = shuffled_df.mapInArrow(
                partial(self._deal_again, hop=hop), PARCEL_SPARK_SCHEMA
            )
        return parcels_df.repartitionById(self.tasks, "bucket").sortWithinPartitions(
            "bucket"
        )

    def received(
        self, batches: Iterable[pa.RecordBatch], batch_bytes: int = LOAD_BYTES
    ) -> Iterator[Iterator]:
        """For each bucket in a shuffled partition, yield its records in batches of about ``batch_bytes``."""
        rows = (row for batch in batches for row in batch.to_pylist())
        for _, parcels in groupby(rows, itemgetter("bucket")):
            yield self._loads(parcels, batch_bytes)

    def _loads(self, parcels: Iterable[dict], batch_bytes: int) -> Iterator[np.ndarray]:
        buffer, buffered_bytes = [], 0
        for row in parcels:
            if buffered_bytes >= batch_bytes:
                yield self.unpack(buffer)
                buffer, buffered_bytes = [], 0
            buffer.append(row)
            buffered_bytes += row["records"] * self.dtype.itemsize
        yield self.unpack(buffer)

    def _deal_again(
        self, batches: Iterable[pa.RecordBatch], hop: int
    ) -> Iterator[pa.RecordBatch]:
        for bucket_batches in self.received(batches):
            for records in bucket_batches:
                yield from self.pack(records, hop)


def plan_shuffle_route(
    spark: SparkSession,
    records: int,
    per_bucket: int = RECORDS_PER_BUCKET,
    **fields: str,
) -> ShuffleRoute:
    """Create a route sized for the estimated record count, with the same number of buckets per shuffle partition."""
    num_tasks = get_parallel_task_count(spark)
    return ShuffleRoute(
        num_tasks * (records // (per_bucket * num_tasks) + 1),
        num_tasks,
        FAN_OUT,
        **fields,
    )
