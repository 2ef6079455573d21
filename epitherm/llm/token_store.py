"""ORC storage for a tokenized corpus, sorted by ascending ``doc_id``.

ORC stores token ids with integer run-length encoding in stripes that are read in parallel. Each
row group has an index entry and a Bloom filter on ``doc_id``, so predicate pushdown on that column
skips files, stripes and row groups using metadata alone.
"""

import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epitherm import storage
from epitherm.errors import MissingInputError
from epitherm.functions.values import array_literal
from epitherm.llm.arrays import lengths_to_offsets, split_batches, texts_of
from epitherm.llm.corpus import prepare_corpus, total_bytes
from epitherm.llm.tokenizer import Encoder, Vocabulary

SHARD_TEXT_BYTES = 64 << 20
STRIPE_BYTES = 8 << 20
ROWS_PER_INDEX_ENTRY = 1_000

_STORE_SCHEMA = (
    "doc_id long, shard int, shard_start long, n_tokens long, ids array<int>"
)
_MANIFEST_FILE = "_manifest.json"


def _encode_shard(
    batches: Iterable[pa.RecordBatch], vocabulary: Vocabulary, end_id: int
) -> Iterator[pa.RecordBatch]:
    encoder, shard_offset = None, 0
    for batch in split_batches(batches):
        encoder = encoder or Encoder(vocabulary)
        token_ids, offsets = encoder.encode(texts_of(batch), end_id)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "shard": batch["shard"],
                "shard_start": shard_offset + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": pa.ListArray.from_arrays(offsets, token_ids),
            }
        )
        shard_offset += len(token_ids)


def write_token_store(
    docs: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    end_id: int,
    shard_text_bytes: int = SHARD_TEXT_BYTES,
    stripe_bytes: int = STRIPE_BYTES,
) -> None:
    """Tokenize each document, append ``end_id``, and write one ORC file per ``doc_id`` range to a new ``folder``.

    An empty or null text encodes to just ``end_id``; see the package docstring for other edge cases.
    The manifest holds each file's token count and is written last to mark the store as complete.
    """
    spark = docs.sparkSession
    corpus = prepare_corpus(docs)
    num_shards = max(
        spark.sparkContext.defaultParallelism,
        total_bytes(corpus) // shard_text_bytes + 1,
    )
    sorted_docs = corpus.repartitionByRange(num_shards, "doc_id").sortWithinPartitions(
        "doc_id"
    )
    encode = partial(_encode_shard, vocabulary=vocabulary, end_id=end_id)
    orc_options = {
        "orc.stripe.size": stripe_bytes,
        "orc.rows.between.memory.checks": 1,
        "orc.row.index.stride": ROWS_PER_INDEX_ENTRY,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": 0.01,
    }
    encoded = sorted_docs.withColumn("shard", F.spark_partition_id()).mapInArrow(
        encode, _STORE_SCHEMA
    )
    encoded.write.options(**orc_options).orc(folder, compression="zstd")

    counts = dict(
        spark.read.schema(_STORE_SCHEMA)
        .orc(folder)
        .groupBy("shard")
        .agg(F.sum("n_tokens"))
        .collect()
    )
    manifest = {
        "tokenizer_version": vocabulary.version,
        "end_id": end_id,
        "shard_tokens": [
            counts.get(shard, 0) for shard in range(max(counts, default=0) + 1)
        ],
    }
    storage.write_json(spark, f"{folder}/{_MANIFEST_FILE}", manifest)


def read_token_store(spark: SparkSession, folder: str) -> DataFrame:
    """Read all stored documents as ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``."""
    if not storage.exists(spark, f"{folder}/{_MANIFEST_FILE}"):
        raise MissingInputError(f"No complete token store at {folder}")
    shard_tokens = storage.read_json(spark, f"{folder}/{_MANIFEST_FILE}")[
        "shard_tokens"
    ]
    start = array_literal(list(accumulate(shard_tokens, initial=0)), "bigint")[
        F.col("shard")
    ] + F.col("shard_start")
    return (
        spark.read.schema(_STORE_SCHEMA)
        .orc(folder)
        .select("doc_id", start.alias("start"), "n_tokens", "ids")
    )


def ids_crc32(ids_column: str) -> Column:
    """Compute the unsigned CRC-32 of each token id array, serialized as little-endian 32-bit integers."""

    def compute_checksums(id_lists: pa.Array) -> pa.Array:
        values = id_lists.flatten().to_numpy().astype("<i4", copy=False)
        bounds = pairwise(lengths_to_offsets(id_lists.value_lengths().to_numpy()))
        return pa.array(
            [zlib.crc32(values[start:end]) for start, end in bounds], pa.int64()
        )

    return F.arrow_udf(compute_checksums, "long")(ids_column)
