"""Pack documents into fixed-length training sequences with few splits and little padding.

Only a histogram of piece lengths is collected to the driver. It is converted into repeated patterns,
and each piece's placement is computed from its length and its rank among pieces of that length.
"""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from itertools import accumulate
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epitherm.functions.values import array_literal, running_total
from epitherm.llm.arrays import (
    to_binary_array,
    to_byte_buffer,
    lengths_to_segment_ids,
    concat_ranges,
    iter_text_chunks,
)
from epitherm.llm.corpus import broadcast_if_small, prepare_corpus
from epitherm.llm.cutting_stock import Pattern, plan_patterns
from epitherm.llm.scratch import stored
from epitherm.llm.tokenizer import Encoder, Vocabulary

SEQUENCE_TOKENS = 2048
MAX_PADDING = 1 / 32
ID_BYTES = 4

_PLACEMENT_COLUMNS = ["doc_id", "start", "length", "sequence_id", "offset"]


class PackingLayout:
    """Maps a piece's length and rank to its placement, given patterns ordered fullest first.

    Some histograms cannot be packed tightly, e.g. when all pieces are just over half a sequence.
    The emptiest sequences are then dropped and their pieces are redistributed, split if necessary,
    into the remaining sequences' gaps of more than ``tolerated_gap`` tokens.
    """

    def __init__(self, patterns: list[Pattern], capacity: int, tolerated_gap: int):
        self._fills = [sum(pattern.lengths) for pattern in patterns]
        self._gaps = [
            capacity - fill if capacity - fill > tolerated_gap else 0
            for fill in self._fills
        ]
        repeats = [pattern.repeats for pattern in patterns]
        self._sequences_before = list(accumulate(repeats, initial=0))
        self._tokens_before = list(
            accumulate(map(int.__mul__, repeats, self._fills), initial=0)
        )
        self._room_before = list(
            accumulate(map(int.__mul__, repeats, self._gaps), initial=0)
        )

        self._slots = defaultdict(list)
        next_rank = Counter()
        for first_sequence, pattern in zip(self._sequences_before, patterns):
            for length, offset in zip(
                pattern.lengths, accumulate(pattern.lengths, initial=0)
            ):
                self._slots[length].append((next_rank[length], first_sequence, offset))
                next_rank[length] += pattern.repeats

        sequence_ids = range(self._sequences_before[-1])
        total_tokens = self._tokens_before[-1]
        self._kept = bisect_left(
            sequence_ids,
            total_tokens,
            key=lambda sequence_id: sum(self._before(sequence_id)),
        )

    def _before(self, sequence_id: int) -> tuple[int, int]:
        """Return the cumulative token count and usable free space of all sequences before ``sequence_id``."""
        pattern_index = bisect_right(self._sequences_before, sequence_id) - 1
        repeat_index = sequence_id - self._sequences_before[pattern_index]
        n_tokens = (
            self._tokens_before[pattern_index]
            + repeat_index * self._fills[pattern_index]
        )
        return (
            n_tokens,
            self._room_before[pattern_index] + repeat_index * self._gaps[pattern_index],
        )

    def place(self, length: int, rank: int) -> Iterator[tuple[int, int, int, int]]:
        """Yield (start in piece, length, sequence id, offset in sequence) for each part of a piece, usually one."""
        slots = self._slots[length]
        first_rank, first_sequence, offset = slots[bisect_left(slots, (rank + 1,)) - 1]
        sequence_id = first_sequence + rank - first_rank
        if sequence_id < self._kept:
            yield 0, length, sequence_id, offset
            return
        overflow_offset = (
            self._before(sequence_id)[0] - self._before(self._kept)[0] + offset
        )
        n_placed = 0
        while n_placed < length:
            pattern_index = (
                bisect_right(self._room_before, overflow_offset + n_placed) - 1
            )
            repeat_index, gap_offset = divmod(
                overflow_offset + n_placed - self._room_before[pattern_index],
                self._gaps[pattern_index],
            )
            part_length = min(length - n_placed, self._gaps[pattern_index] - gap_offset)
            yield n_placed, part_length, self._sequences_before[
                pattern_index
            ] + repeat_index, self._fills[pattern_index] + gap_offset
            n_placed += part_length


def _place_pieces(
    batches: Iterable[pa.RecordBatch], layout: PackingLayout
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        placements = [
            (doc_id, start + part_start, *placement)
            for doc_id, start, length, rank in zip(
                *(column.to_numpy().tolist() for column in batch.columns)
            )
            for part_start, *placement in layout.place(length, rank)
        ]
        yield pa.record_batch(list(np.array(placements).T), names=_PLACEMENT_COLUMNS)


def _rank_within_length(pieces: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Rank the pieces of each length from 0. Lengths are salted to avoid skew, as most pieces may share one length.

    The number of salts is the square root of the length's count, so neither window has partitions much
    larger than that. The ranks depend only on the documents, not on the cluster configuration.
    """
    salt_counts = [
        isqrt(histogram.get(length, 1))
        for length in range(max(histogram, default=0) + 1)
    ]
    n_salts = array_literal(salt_counts, "bigint")[F.col("length").cast("int")]
    salted = pieces.withColumn("salt", F.pmod(F.xxhash64("doc_id", "start"), n_salts))
    rank_offset = running_total("count", ["length"], "salt") - F.col("count")
    offsets = (
        salted.groupBy("length", "salt")
        .count()
        .select("length", "salt", rank_offset.alias("before"))
    )
    rank_in_salt = F.row_number().over(
        Window.partitionBy("length", "salt").orderBy("doc_id", "start")
    )
    rank = (F.col("before") + rank_in_salt - 1).alias("rank")
    return salted.join(offsets, ["length", "salt"]).select(
        "doc_id", "start", "length", rank
    )


def place_pieces(
    doc_sizes: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    max_padding: float = MAX_PADDING,
) -> DataFrame:
    """Assign each token of the documents (``doc_id``, ``doc_tokens``) a position in a sequence of at most ``capacity``.

    A document is split into full sequences and a remainder. The remainder is split further only if
    sequences would otherwise have more than the fraction ``max_padding`` unused; 1 disables such splits.
    Returns one row per piece with ``doc_id``, ``start``, ``length``, ``sequence_id`` and ``offset``.
    Sequences are numbered from 0, and the pieces within each are contiguous.
    """
    starts = F.explode(
        F.sequence(F.lit(0).cast("long"), F.col("doc_tokens") - 1, F.lit(capacity))
    )
    pieces = doc_sizes.filter("doc_tokens > 0").select(
        "doc_id", "doc_tokens", starts.alias("start")
    )
    pieces = pieces.withColumn(
        "length", F.least(F.col("doc_tokens") - F.col("start"), F.lit(capacity))
    )
    histogram = dict(pieces.groupBy("length").count().collect())
    layout = PackingLayout(
        plan_patterns(histogram, capacity), capacity, int(max_padding * capacity)
    )
    schema = ", ".join(f"{name} long" for name in _PLACEMENT_COLUMNS)
    return _rank_within_length(pieces, histogram).mapInArrow(
        partial(_place_pieces, layout=layout), schema
    )


def _encode_documents(
    batches: Iterable[pa.RecordBatch],
    vocabulary: Vocabulary,
    end_id: int,
    capacity: int,
) -> Iterator[pa.RecordBatch]:
    """Tokenize each document into rows of at most ``capacity`` ids, so row size stays bounded for long documents."""
    encoder = None
    for chunk in iter_text_chunks(batches):
        encoder = encoder or Encoder(vocabulary)
        token_ids, offsets = encoder.encode(chunk, end_id)
        doc_sizes = np.diff(offsets)
        rows_per_doc = -(-doc_sizes // capacity)
        doc_indices = lengths_to_segment_ids(rows_per_doc)
        base_offsets = concat_ranges(0, rows_per_doc) * capacity
        packed_ids = to_binary_array(
            token_ids.astype("<u4"),
            np.append(offsets[doc_indices] + base_offsets, len(token_ids)),
        )
        yield pa.record_batch(
            {
                "doc_id": chunk.ids[doc_indices],
                "doc_tokens": doc_sizes[doc_indices],
                "base": base_offsets,
                "ids": packed_ids,
            }
        )


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    capacity: int = SEQUENCE_TOKENS,
    max_padding: float = MAX_PADDING,
) -> DataFrame:
    """Tokenize every document, append ``end_id``, and assign its tokens to sequences with ``place_pieces``.

    Pieces also include ``doc_tokens`` and their token ``ids``, as little-endian unsigned 32-bit integers.
    An empty or null text encodes to just ``end_id``, and pieces of equal length are ranked by a hash
    of their document id. See the package documentation for other input edge cases.
    """
    encode = partial(
        _encode_documents, vocabulary=vocabulary, end_id=end_id, capacity=capacity
    )
    encoded = stored(
        prepare_corpus(docs).mapInArrow(
            encode, "doc_id long, doc_tokens long, base long, ids binary"
        )
    )
    placements = stored(
        place_pieces(
            encoded.filter("base = 0").select("doc_id", "doc_tokens"),
            capacity,
            max_padding,
        )
    )
    offset_in_row = F.col("start") % capacity
    pieces = encoded.join(
        broadcast_if_small(
            placements.withColumn("base", F.col("start") - offset_in_row)
        ),
        ["doc_id", "base"],
    )
    token_ids = F.substring(
        "ids",
        (offset_in_row * ID_BYTES + 1).cast("int"),
        (F.col("length") * ID_BYTES).cast("int"),
    )
    return pieces.select(*_PLACEMENT_COLUMNS, "doc_tokens", token_ids.alias("ids"))


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Return one row per packed sequence: ``sequence_id``, ``doc_ids``, ``offsets``, ``n_tokens``, ``input_ids``.

    A sequence is padded to ``capacity``, unless its length is a power of two.
    """

    def pad_sequences(packed_ids: pa.Array) -> pa.Array:
        data, offsets = to_byte_buffer(packed_ids)
        offsets = offsets // ID_BYTES
        lengths = np.diff(offsets)
        padding = np.where(np.bitwise_count(lengths) == 1, 0, capacity - lengths)
        token_ids = np.insert(data.view("<i4"), np.repeat(offsets[1:], padding), pad_id)
        return pa.ListArray.from_arrays(
            offsets + np.append(0, np.cumsum(padding)), token_ids
        )

    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    sequences = pieces.groupBy("sequence_id").agg(
        parts, F.sum("length").alias("n_tokens")
    )
    packed_ids = F.aggregate(
        "parts", F.lit(b""), lambda acc, part: F.concat(acc, part.ids)
    )
    return sequences.select(
        "sequence_id",
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
        "n_tokens",
        F.arrow_udf(pad_sequences, "array<int>")(packed_ids).alias("input_ids"),
    )
