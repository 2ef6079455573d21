"""Test WARC archive round trips and capture index ordering."""

import base64
import gzip
import hashlib
from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from epitherm import storage
from epitherm.errors import JobError, MissingInputError
from epitherm.llm.capture_index import build_capture_index, merge_runs, url_key
from epitherm.llm.warc import read_archives, write_archives
from tests.llm.corpora import EDGE_CASE_ROWS, texts_by_id, prose, collect_sorted_rows
from tests.support import SimulatedCrash

PAGES_SCHEMA = "page_id long, html string, url string, seen timestamp_ntz, payload string, archive string"
NOON = datetime(2024, 5, 1, 12)
# Synthetic URLs, including deliberately malformed values and a header injection attempt.
EDGE_CASE_URLS = [
    None,
    "",
    "http://example.org/a b\r\nWARC-Type: forged",
    "no address",
    "http://é.example/漢",
]


def make_pages_df(spark, rows: list[tuple]):
    return spark.createDataFrame(
        [(*row, "extra", "extra") for row in rows], PAGES_SCHEMA
    )


@pytest.mark.parametrize("revisit_min_bytes", [0, 5])
def test_pages_round_trip_with_deduplicated_payloads(
    spark, tmp_path, revisit_min_bytes
):
    pages = [
        *EDGE_CASE_ROWS,
        *enumerate(["hot", "<p>copy</p>", "\r\n\r\nWARC/1.1\r\n\r\n", "hot"] * 8),
    ]
    rows = [
        (*page, EDGE_CASE_URLS[n % len(EDGE_CASE_URLS)], None)
        for n, page in enumerate(pages)
    ]
    folder = str(tmp_path / "50% of a crawl")
    payloads = {key: html.encode() for key, html in texts_by_id(pages).items()}
    assert write_archives(
        make_pages_df(spark, rows), folder, revisit_min_bytes=revisit_min_bytes
    ) == len(payloads)

    expected = []
    for page_id, payload in payloads.items():
        canonical_id = max(
            other_id for other_id in payloads if payloads[other_id] == payload
        )
        is_revisit = canonical_id != page_id and len(payload) >= revisit_min_bytes
        record_fields = (
            ("revisit", canonical_id, None)
            if is_revisit
            else ("response", None, payload)
        )
        expected.append(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *record_fields,
            )
        )
    columns = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    ]
    assert collect_sorted_rows(read_archives(spark, folder), *columns) == expected
    with pytest.raises(JobError, match="exists already"):
        write_archives(make_pages_df(spark, rows), folder)


def test_index_orders_captures_across_range_partitions(spark, output):
    urls = [
        *["https://www.example.org/hot#top"] * 30,
        *EDGE_CASE_URLS,
        *(f"http://h{n % 9}.example/" for n in range(55)),
    ]
    rows = [
        (n, prose(n, 5), url, NOON + timedelta(hours=n * 7 % 13))
        for n, url in enumerate(urls)
    ]
    write_archives(make_pages_df(spark, rows), output, time_column="seen")
    index = (
        build_capture_index(read_archives(spark, output), captures_per_range=10)
        .orderBy("position")
        .collect()
    )
    assert [capture.position for capture in index] == list(range(1, len(rows) + 1))
    assert index == sorted(
        index,
        key=lambda capture: (capture.url_key, capture.timestamp, capture.record_id),
    )

    capture_counts = Counter()
    for capture in index:
        capture_counts[capture.url_key] += 1
        assert capture.capture_number == capture_counts[capture.url_key]
        assert capture.timestamp == f"{rows[capture.page_id][3]:%Y%m%d%H%M%S}"
        member = Path(output, Path(capture.file).name).read_bytes()[
            capture.offset : capture.offset + capture.length
        ]
        record = gzip.decompress(member).decode()
        assert record.startswith("WARC/1.1\r\n") and record.endswith(
            f"\r\n\r\n{rows[capture.page_id][1]}\r\n\r\n"
        )


def test_url_key_canonicalizes_urls(spark):
    expected_keys = {
        "https://www.Example.org/a?y=1&x=2#b": "org,example)/a?x=2&y=1",
        "http://user@blog.example.org:80": "org,example,blog)/",
        "http://example.org:8080?q": "org,example:8080)/?q",
    }
    urls_df = spark.createDataFrame([(url,) for url in expected_keys], "url string")
    assert dict(urls_df.select("url", url_key(F.col("url"))).collect()) == expected_keys


@pytest.mark.parametrize("complaint", ["is cut off", "does not match its digest"])
def test_corrupt_archive_error_includes_file_name(spark, tmp_path, complaint):
    # The record is deliberately corrupt.
    record = gzip.compress(
        b"WARC/1.1\r\nWARC-Payload-Digest: sha1:"
        + b"A" * 32
        + b"\r\nContent-Length: 1\r\n\r\nx"
    )
    (tmp_path / "bad.warc.gz").write_bytes(
        record[:-9] if complaint == "is cut off" else record
    )
    with pytest.raises(
        PySparkException, match=f"bad.warc.gz is damaged: .*{complaint}"
    ):
        read_archives(spark, str(tmp_path)).collect()


@given(st.lists(st.lists(st.tuples(st.integers(0, 20))).map(sorted)))
def test_loser_tree_merges_any_number_of_sorted_runs(runs):
    assert list(merge_runs(runs)) == sorted(entry for run in runs for entry in run)


def test_rejects_partially_written_archives(spark, output, monkeypatch):
    def simulate_crash(*_):
        raise SimulatedCrash

    pages_df = spark.createDataFrame(
        [(1, "http://example.org/", "<p>")], "page_id long, url string, html string"
    )
    monkeypatch.setattr(storage, "write_text", simulate_crash)
    with pytest.raises(SimulatedCrash):
        write_archives(pages_df, output)
    with pytest.raises(MissingInputError, match="not written to their end"):
        read_archives(spark, output)
