"""Which of very many hashed keys occur more than once: the first sieve of searches for repeated content."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from epitherm.llm.arrays import Texts, changes, mix, text_chunks
from epitherm.llm.parcels import PARCELS, Route, plan_route
from epitherm.llm.scratch import stored

Postings = Callable[[Texts], dict[str, np.ndarray]]


def _after_the_second(keys: np.ndarray) -> np.ndarray:
    """Which of these sorted keys have two equal ones before them."""
    surplus = np.zeros(len(keys), bool)
    surplus[2:] = keys[2:] == keys[:-2]
    return surplus


def _post(
    batches: Iterable[pa.RecordBatch], postings: Postings, route: Route
) -> Iterator[pa.RecordBatch]:
    """Two postings of a key prove it shared to its home bucket; a chunk's further ones may go anywhere."""
    for chunk in text_chunks(batches):
        columns = postings(chunk)
        keys = columns.pop("key")
        order = np.argsort(keys)
        home = route.bucket_of(keys)
        records = route.records(home, home=home, key=keys.astype(np.uint32), **columns)
        surplus = order[_after_the_second(keys[order])]
        records["proven"][surplus] = True
        records["bucket"][surplus] = route.bucket_of(
            mix(records["doc_id"][surplus] + surplus // 64)
        )
        yield from route.pack(records)


def _shared_records(
    loads: Iterator[np.ndarray], dtype: np.dtype
) -> Iterator[np.ndarray]:
    """Between loads, at most two postings of each key are held."""
    held = np.empty(0, dtype)
    for load in loads:
        yield load.compress(load["proven"])
        held = np.concatenate([held, load.compress(~load["proven"])])
        held = held.take(np.argsort(held["key"].copy()))
        surplus = _after_the_second(held["key"])
        yield held.compress(surplus)
        held = held.compress(~surplus)
    first = changes(held["key"])
    yield held.compress(~(first & np.roll(first, -1)))


def _sieve(
    batches: Iterable[pa.RecordBatch], route: Route, columns: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    for loads in route.received(batches):
        for records in filter(len, _shared_records(loads, route.dtype)):
            keys = records["home"].astype(np.int64) << 32 | records["key"]
            yield pa.record_batch(
                {"key": keys, **{name: records[name].copy() for name in columns}}
            )


def shared_postings(
    corpus: DataFrame, postings: Postings, details: Sequence[str], expected: int
) -> DataFrame:
    """A stored table of all postings whose key occurs at least twice in the corpus.

    ``postings`` gives for a chunk of texts the columns ``key`` (a 64-bit hash), ``doc_id`` and the
    32-bit ``details``; about ``expected`` are made in all. Keys are shortened to their bucket and
    32 bits, so about one in 4,000 is shared by chance, but equal keys always stay equal.
    """
    fields = {
        "key": "u4",
        "home": "i4",
        "proven": "?",
        "doc_id": "i8",
        **dict.fromkeys(details, "i4"),
    }
    route = plan_route(corpus.sparkSession, expected, **fields)
    parcels = corpus.sortWithinPartitions("doc_id").mapInArrow(
        partial(_post, postings=postings, route=route), PARCELS
    )
    schema = ", ".join(
        ["key long", "doc_id long", *(f"{name} int" for name in details)]
    )
    sieve = partial(_sieve, route=route, columns=["doc_id", *details])
    return stored(route.deliver(parcels).mapInArrow(sieve, schema))
