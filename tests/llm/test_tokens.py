"""Test the encoder, ORC token store and token ledger against reference encodings of each full text."""

import struct
import zlib
from collections import Counter
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyarrow import orc

from epitherm import storage
from epitherm.errors import JobError, MissingInputError
from epitherm.llm.arrays import texts_of
from epitherm.llm.token_ledger import TokenLedger
from epitherm.llm.token_store import ids_crc32, read_token_store, write_token_store
from epitherm.llm.tokenizer import Encoder, load_vocabulary
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    texts_by_id,
    make_documents_df,
    prose,
    collect_sorted_rows,
)
from tests.support import SimulatedCrash, get_physical_plan

CHARACTERS = "  \n\t'.,asT7éÉßµªÿ×Σİ漢\u0301\u00a0\u2003\x00\x1f"
TEXT_FRAGMENTS = [
    *CHARACTERS,
    "'ll",
    "<|endoftext|>",
    "<|startoftext|>",
    " the",
    "\r\n",
]
CHANGES_SCHEMA = "doc_id long, text string, source string, lang string, gone boolean, n_tokens string"


@pytest.mark.parametrize("by_word", [True, False])
@pytest.mark.parametrize("file_name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_full_text_encoding(plain_ids, file_name, by_word):
    vocabulary = load_vocabulary(file_name, by_word=by_word)
    encoder = Encoder(vocabulary)

    @given(
        st.lists(
            st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join)
            | st.text(),
            min_size=1,
            max_size=9,
        )
    )
    def assert_matches_reference(texts):
        ids, offsets = encoder.encode(
            texts_of(pa.record_batch({"doc_id": np.arange(len(texts)), "text": texts})),
            1,
        )
        actual = [ids[start:end].tolist() for start, end in pairwise(offsets)]
        assert actual == [[*plain_ids(vocabulary, text), 1] for text in texts]

    assert_matches_reference()


def test_token_store_round_trips_ids_in_document_order(
    spark, word_bpe, plain_ids, output
):
    rows = [*EDGE_CASE_ROWS, *((n, prose(n, n)) for n in range(60, 0, -1))]
    write_token_store(
        make_documents_df(spark, rows),
        output,
        word_bpe,
        end_id=2,
        shard_text_bytes=50_000,
    )
    ids_by_doc = {
        doc_id: [*plain_ids(word_bpe, text), 2]
        for doc_id, text in texts_by_id(rows).items()
    }
    expected = [
        (doc_id, start, len(ids), ids, zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        for (doc_id, ids), start in zip(
            ids_by_doc.items(), accumulate(map(len, ids_by_doc.values()), initial=0)
        )
    ]
    assert (
        collect_sorted_rows(
            read_token_store(spark, output).withColumn("checksum", ids_crc32("ids"))
        )
        == expected
    )
    files = sorted(Path(output).glob("*.orc"))
    assert len(files) > 3
    assert [
        doc_id
        for file in files
        for doc_id in orc.read_table(file)["doc_id"].to_pylist()
    ] == list(ids_by_doc)


def test_stripes_support_parallel_reads_and_predicate_pushdown(
    spark, word_bpe, output, settings
):
    docs_df = make_documents_df(
        spark, [(2 * n, prose(n % 500, 40)) for n in range(8_000)]
    )
    write_token_store(docs_df, output, word_bpe, end_id=2, stripe_bytes=1 << 16)
    files = [orc.ORCFile(file) for file in Path(output).glob("*.orc")]
    assert sum(file.nstripes for file in files) > len(files)

    def count_matched_and_scanned_rows(doc_id: int) -> tuple[int, int]:
        lookup_df = read_token_store(spark, output).filter(f"doc_id = {doc_id}")
        matched = lookup_df.collect()
        scan = lookup_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        assert "EqualTo(doc_id" in get_physical_plan(lookup_df)
        return len(matched), scan.metrics().apply("numOutputRows").value()

    matched, scanned = count_matched_and_scanned_rows(3_000)
    assert matched == 1 and scanned <= 1_000
    # Only a Bloom filter can rule out a missing ID that falls within the stored min/max range.
    assert min(
        count_matched_and_scanned_rows(3_001), count_matched_and_scanned_rows(3_003)
    ) == (0, 0)

    settings("spark.sql.files.maxPartitionBytes", "20000")
    assert read_token_store(spark, output).selectExpr(
        "spark_partition_id()"
    ).distinct().count() > len(files)


def test_incomplete_store_or_missing_tokenizer_raises_descriptive_error(spark, output):
    with pytest.raises(MissingInputError, match="No complete token store"):
        read_token_store(spark, output)
    with pytest.raises(MissingInputError, match="absent.json"):
        load_vocabulary("absent.json")


def test_totals_stay_correct_after_updates_replays_and_crash(
    spark, byte_bpe, word_bpe, plain_ids, output, monkeypatch
):
    def compute_totals(vocabulary, docs: list[tuple]) -> set[tuple]:
        totals = Counter()
        for text, *group in docs:
            totals[tuple(group)] += np.array(
                [1, len(plain_ids(vocabulary, text)), len(text.encode())]
            )
        return {
            (*group, vocabulary.version, *sums.tolist())
            for group, sums in totals.items()
        }

    def apply_batch(batch_id: str, rows: list[tuple], vocabulary=byte_bpe) -> bool:
        changes = spark.createDataFrame(
            [(*row, "extra") for row in rows], CHANGES_SCHEMA
        ).coalesce(1)
        return TokenLedger(spark, output).apply(
            batch_id, changes, vocabulary, deleted_column="gone"
        )

    def read_totals() -> set[tuple]:
        return set(map(tuple, TokenLedger(spark, output).totals().collect()))

    def simulate_crash(*_):
        raise SimulatedCrash

    initial_docs = [
        (prose(1, 30_000), "web", "en"),
        (prose(2, 9), "web", "en"),
        ("é", "books", "fr"),
        ("", None, None),
    ]
    edge_cases = [(1, *initial_docs[1], False), (1, "shorter", "x", "y", None)]
    edge_cases += [(3, None, None, None, None), (None, "no id", "x", "y", None)]
    assert read_totals() == set()
    assert apply_batch(
        "first",
        [*((n, *doc, False) for n, doc in enumerate(initial_docs)), *edge_cases],
    )
    assert read_totals() == compute_totals(byte_bpe, initial_docs)

    revised = ("revised and moved", "news", "en")
    changes = [
        (0, *revised, False),
        (2, *initial_docs[2], False),
        (2, None, None, None, True),
        (99, *revised, True),
    ]
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(storage, "write_json", simulate_crash)
        apply_batch("second", changes)
    assert read_totals() == compute_totals(byte_bpe, initial_docs)
    assert [
        apply_batch("second", changes),
        apply_batch("second", changes),
        apply_batch("first", edge_cases),
    ] == [True, False, False]
    assert apply_batch("other version", [(0, *revised, False)], word_bpe)
    assert read_totals() == compute_totals(
        byte_bpe, [revised, initial_docs[1], initial_docs[3]]
    ) | compute_totals(word_bpe, [revised])
    assert TokenLedger(spark, output).batch_ids() == [
        "first",
        "second",
        "other version",
    ]


def make_web_changes_df(spark, *docs: tuple[int, str | None]):
    """Build a change batch for a single source and language. A null text marks the document as deleted."""
    rows = [(doc_id, text, "web", "en", text is None, "extra") for doc_id, text in docs]
    return spark.createDataFrame(rows, CHANGES_SCHEMA).coalesce(1)


def test_concurrent_commits_do_not_lose_batches(spark, byte_bpe, output, monkeypatch):
    ledger = TokenLedger(spark, output)

    def write_after_concurrent_commit(*args):
        monkeypatch.undo()
        assert TokenLedger(spark, output).apply(
            "rival", make_web_changes_df(spark, (1, "a")), byte_bpe
        )
        storage.write_json(*args)

    monkeypatch.setattr(storage, "write_json", write_after_concurrent_commit)
    with pytest.raises(JobError, match="committed meanwhile"):
        ledger.apply("own", make_web_changes_df(spark, (2, "a a")), byte_bpe)
    assert ledger.apply("own", make_web_changes_df(spark, (2, "a a")), byte_bpe)
    assert ledger.batch_ids() == ["rival", "own"]
    assert collect_sorted_rows(ledger.totals(), "n_docs", "n_tokens") == [(2, 3)]


def test_ledger_does_not_read_compacted_deltas(spark, byte_bpe, word_bpe, output):
    ledger = TokenLedger(spark, output)
    ledger.apply(
        "first",
        make_web_changes_df(spark, (1, "a"), (2, "a a"), (3, "a a a")),
        byte_bpe,
        "gone",
    )
    ledger.apply(
        "second",
        make_web_changes_df(spark, (1, None), (2, "a a a a")),
        byte_bpe,
        "gone",
    )
    old_delta_files = list(Path(output).glob("batches/*/deltas/*.parquet"))
    ledger.apply("other version", make_web_changes_df(spark, (2, "a")), word_bpe)
    totals_before = collect_sorted_rows(ledger.totals())
    ledger.compact(byte_bpe)
    assert collect_sorted_rows(ledger.totals()) == totals_before and old_delta_files

    # Corrupt the pre-compaction delta files so that any attempt to read them fails.
    for file in old_delta_files:
        file.write_bytes(b"spoilt")
    assert not ledger.apply("first", make_web_changes_df(spark, (1, "a")), byte_bpe)
    assert ledger.apply(
        "third",
        make_web_changes_df(spark, (1, None), (2, None), (3, "a a")),
        byte_bpe,
        "gone",
    )
    assert ledger.apply(
        "other version emptied", make_web_changes_df(spark, (2, None)), word_bpe, "gone"
    )
    assert collect_sorted_rows(
        ledger.totals(), "tokenizer_version", "n_docs", "n_tokens"
    ) == [(byte_bpe.version, 1, 2)]
    assert ledger.batch_ids() == [
        "first",
        "second",
        "other version",
        "third",
        "other version emptied",
    ]
