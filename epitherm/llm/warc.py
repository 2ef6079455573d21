"""Read and write web pages as WARC 1.1 archives (ISO 28500) with one gzip member per record."""

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from epitherm import storage
from epitherm.errors import JobError, MissingInputError, require_columns
from epitherm.llm.corpus import deduplicate_by_key
from epitherm.llm.scratch import stored
from epitherm.session import get_parallel_task_count

ARCHIVE_PAYLOAD_BYTES = 256 << 20
UNKNOWN_DATE = "1970-01-01T00:00:00Z"
UNKNOWN_URL = "about:blank"
READ_BYTES = 1 << 16
BATCH_BYTES = 8 << 20

_RECORD_ID_TEMPLATE = "<urn:epitherm:page:{}>"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD_SCHEMA = (
    "file string, offset long, length long, record_id string, record_type string, url string, date string, "
    "page_id long, refers_to long, payload_digest string, payload_bytes long, payload binary"
)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


def _serialize_headers(start_line: str, headers: dict) -> bytes:
    return "\r\n".join(
        [start_line, *(f"{name}: {value}" for name, value in headers.items()), "", ""]
    ).encode()


def _escape_url(url: str) -> str:
    return re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url)


def _serialize_record(page: dict) -> bytes:
    is_revisit = page["original_id"] is not None
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": page["n_bytes"],
    }
    block = _serialize_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if is_revisit else page["payload"]
    )
    warc_headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _RECORD_ID_TEMPLATE.format(page["page_id"]),
        "WARC-Date": page["date"],
        "WARC-Target-URI": _escape_url(page["url"]),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(page["sha1"]).decode(),
    }
    if is_revisit:
        warc_headers["WARC-Profile"] = _REVISIT_PROFILE
        warc_headers["WARC-Refers-To"] = _RECORD_ID_TEMPLATE.format(page["original_id"])
        warc_headers["WARC-Refers-To-Target-URI"] = _escape_url(page["original_url"])
        warc_headers["WARC-Refers-To-Date"] = page["original_date"]
    warc_headers |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _serialize_headers("WARC/1.1", warc_headers) + block + b"\r\n\r\n"


def _write_files(
    batches: Iterable[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    """Write each archive to a temporary file and rename it when complete. Task retries write identical bytes."""
    file_system, base_path = _resolve_filesystem(folder)
    pages = (page for batch in batches for page in batch.to_pylist())
    for archive_id, archive_pages in groupby(pages, itemgetter("archive")):
        temp_path = f"{base_path}/_{uuid.uuid4().hex}.open"
        num_records = 0
        with file_system.open_output_stream(
            temp_path, compression=None, buffer_size=BATCH_BYTES
        ) as stream:
            for num_records, page in enumerate(archive_pages, 1):
                stream.write(zlib.compress(_serialize_record(page), level=3, wbits=31))
        file_system.move(temp_path, f"{base_path}/pages-{archive_id:06d}.warc.gz")
        yield pa.record_batch({"records": [num_records]})


def write_archives(
    pages: DataFrame,
    folder: str,
    time_column: str | None = None,
    revisit_min_bytes: int = 0,
    archive_payload_bytes: int = ARCHIVE_PAYLOAD_BYTES,
) -> int:
    """Write one record per page (``page_id``, ``url``, ``html``) to a new ``folder`` and return the record count.

    Identical payloads of at least ``revisit_min_bytes`` are deduplicated: the page with the largest
    id becomes the response record and the others become revisit records referring to it. Null html
    becomes an empty payload, a null URL becomes ``about:blank``, whitespace in URLs is
    percent-encoded, and a missing ``time_column`` value defaults to the Unix epoch. Rows with a null
    id are dropped, and for duplicate ids the row with the greatest html is kept. Executors write
    the files, so ``folder`` must be accessible to PyArrow.
    """
    require_columns(pages.columns, ["page_id", "url", "html"], "the pages")
    spark = pages.sparkSession
    if storage.exists(spark, folder) or not storage.try_claim_folder(spark, folder):
        raise JobError(f"{folder} exists already; archives go to a new folder")
    timestamp = F.col(time_column) if time_column else F.lit(None).cast("timestamp_ntz")
    if dict(pages.dtypes).get(time_column) == "timestamp":
        timestamp = F.convert_timezone(None, F.lit("UTC"), timestamp)
    pages = deduplicate_by_key(pages, "page_id", "html").select(
        F.col("page_id").cast("long"),
        F.coalesce("url", F.lit(UNKNOWN_URL)).alias("url"),
        F.coalesce(
            F.regexp_replace(timestamp.cast("string"), r" (.{8}).*", "T$1Z"),
            F.lit(UNKNOWN_DATE),
        ).alias("date"),
        F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"),
    )
    pages = pages.withColumn("n_bytes", F.octet_length("payload"))

    # Match payloads by SHA-256, because SHA-1 is vulnerable to collision attacks.
    digests = stored(pages.withColumn("payload", F.unhex(F.sha2("payload", 256))))
    by_digest = digests.where(F.col("n_bytes") >= revisit_min_bytes).groupBy("payload")
    latest = by_digest.agg(
        F.max(F.struct("page_id", "url", "date")).alias("page"),
        F.count("*").alias("copies"),
    )
    originals = latest.where("copies > 1").select("payload", "page.*")
    originals = stored(
        originals.toDF("payload", "original_id", "original_url", "original_date")
    )
    revisits = (
        digests.select("page_id", "payload")
        .join(originals, "payload")
        .where("page_id != original_id")
    )

    total_payload_bytes = digests.agg(F.sum("n_bytes")).first()[0] or 0
    num_archives = max(
        get_parallel_task_count(spark), total_payload_bytes // archive_payload_bytes + 1
    )
    archive_id = F.pmod(F.xxhash64("page_id"), F.lit(num_archives)).cast("int")
    join_inputs = [
        df.withColumn("archive", archive_id) for df in (pages, revisits.drop("payload"))
    ]
    partitioned_pages, revisit_refs = (
        df.repartitionById(num_archives, "archive") for df in join_inputs
    )
    records = partitioned_pages.join(
        revisit_refs, ["archive", "page_id"], "left"
    ).withColumn("sha1", F.unhex(F.sha1("payload")))
    sorted_records = records.sortWithinPartitions("archive", "page_id")
    write_partition = partial(
        _write_files, folder=storage.get_qualified_uri(spark, folder)
    )
    count_row = (
        sorted_records.mapInArrow(write_partition, "records long")
        .agg(F.sum("records"))
        .first()
    )
    storage.write_text(spark, f"{folder}/{storage.COMPLETE_MARKER}")
    return count_row[0] or 0


def _iter_gzip_members(stream: BinaryIO) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each gzip member."""
    offset, buffer = 0, b""
    while buffer := buffer or stream.read(READ_BYTES):
        decompressor = zlib.decompressobj(31)
        length = len(buffer)
        parts = [decompressor.decompress(buffer)]
        while not decompressor.eof:
            if not (chunk := stream.read(READ_BYTES)):
                raise ValueError(f"the record at offset {offset} is cut off")
            length += len(chunk)
            parts.append(decompressor.decompress(chunk))
        buffer = decompressor.unused_data
        yield offset, length - len(buffer), b"".join(parts)
        offset += length - len(buffer)


def _split_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    header_block, _, body = message.partition(b"\r\n\r\n")
    pairs = (
        line.partition(":")
        for line in header_block.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in pairs}, body


def _parse_page_id(record_id: str | None) -> int | None:
    match = re.fullmatch(_RECORD_ID_TEMPLATE.format(r"(-?\d+)"), record_id or "")
    return int(match[1]) if match else None


def _parse_record(record: bytes) -> dict:
    warc_headers, body = _split_headers(record)
    content_length = int(warc_headers.get("content-length", -1))
    if (
        not record.startswith(b"WARC/")
        or not 0 <= content_length <= len(body)
        or body[content_length:].strip(b"\r\n")
    ):
        raise ValueError("a gzip member is not exactly one WARC record")
    is_http = warc_headers.get("content-type", "").startswith("application/http")
    http_headers, payload = (
        _split_headers(body[:content_length])
        if is_http
        else ({}, body[:content_length])
    )
    digest_match = re.fullmatch(
        "sha1:([A-Z2-7]{32})", warc_headers.get("warc-payload-digest", "")
    )
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    n_bytes = len(payload)
    if warc_headers.get("warc-type") == "revisit":
        digest = digest_match and digest_match[1]
        payload = None
        n_bytes = (
            int(http_headers["content-length"])
            if http_headers.get("content-length", "").isdecimal()
            else None
        )
    elif digest_match and digest_match[1] != digest:
        raise ValueError(
            f"the payload of {warc_headers.get('warc-record-id')} does not match its digest"
        )
    return {
        "record_id": warc_headers.get("warc-record-id"),
        "record_type": warc_headers.get("warc-type"),
        "url": warc_headers.get("warc-target-uri"),
        "date": warc_headers.get("warc-date"),
        "page_id": _parse_page_id(warc_headers.get("warc-record-id")),
        "refers_to": _parse_page_id(warc_headers.get("warc-refers-to")),
        "payload_digest": digest,
        "payload_bytes": n_bytes,
        "payload": payload,
    }


def _read_files(
    batches: Iterable[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for file in (file for batch in batches for file in batch["file"].to_pylist()):
        (file_system, path), rows, buffered_bytes = _resolve_filesystem(file), [], 0
        try:
            with file_system.open_input_stream(
                path, compression=None, buffer_size=BATCH_BYTES
            ) as stream:
                for offset, length, record in _iter_gzip_members(stream):
                    rows.append(
                        {
                            "file": file,
                            "offset": offset,
                            "length": length,
                            **_parse_record(record),
                        }
                    )
                    if (buffered_bytes := buffered_bytes + len(record)) >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, buffered_bytes = [], 0
        except (ValueError, zlib.error) as exc:
            raise ValueError(f"Archive {file} is damaged: {exc}") from exc
        yield pa.RecordBatch.from_pylist(rows, schema)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``.warc.gz`` files in ``folder`` as one row per record. Files are streamed, not fully loaded.

    ``file``, ``offset`` and ``length`` locate the record. ``payload_digest`` (base32 SHA-1) and
    ``payload_bytes`` are computed from ``payload``. Revisit records have a null payload and report
    the original's digest and size from their headers. The job fails on a corrupt archive, a digest
    mismatch, or incomplete output from ``write_archives``.
    """
    if not storage.exists(spark, folder):
        raise MissingInputError(f"Archives not found at {folder}")
    if storage.exists(
        spark, f"{folder}/{storage.CLAIM_MARKER}"
    ) and not storage.is_complete(spark, folder):
        raise MissingInputError(
            f"The archives at {folder} were not written to their end"
        )
    listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.gz")
        .load(folder)
    )
    files = listing.selectExpr("_metadata.file_path AS file").repartitionByRange(
        get_parallel_task_count(spark), "file"
    )
    return files.mapInArrow(
        partial(
            _read_files, schema=to_arrow_schema(StructType.fromDDL(_RECORD_SCHEMA))
        ),
        _RECORD_SCHEMA,
    )
