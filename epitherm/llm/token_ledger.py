"""Token totals by source, language and tokenizer version, updated incrementally with signed deltas."""

import uuid
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epitherm import storage
from epitherm.errors import JobError, require_columns
from epitherm.llm.arrays import split_batches, texts_of
from epitherm.llm.corpus import semi_join_docs
from epitherm.llm.scratch import stored, tidies_up
from epitherm.llm.tokenizer import Encoder, Vocabulary

GROUP_KEYS = ["source", "lang", "tokenizer_version"]
MEASURE_COLUMNS = ["n_docs", "n_tokens", "n_bytes"]

_TOTALS_SCHEMA = "source string, lang string, tokenizer_version string, n_docs long, n_tokens long, n_bytes long"
_DELTA_SCHEMA = f"doc_id long, {_TOTALS_SCHEMA}"
_TOKEN_COUNT_SCHEMA = "doc_id long, source string, lang string, deleted boolean, n_tokens long, n_bytes long"


def _count_tokens(
    batches: Iterable[pa.RecordBatch], vocabulary: Vocabulary
) -> Iterator[pa.RecordBatch]:
    encoder = None
    for batch in split_batches(batches):
        encoder = encoder or Encoder(vocabulary)
        chunk = texts_of(batch)
        counts = batch.drop_columns("text").append_column(
            "n_tokens", pa.array(np.diff(encoder.encode(chunk)[1]))
        )
        yield counts.append_column("n_bytes", pa.array(np.diff(chunk.offsets)))


def _count_and_deduplicate_changes(
    changes: DataFrame, vocabulary: Vocabulary, deleted_column: str | None
) -> DataFrame:
    """Count tokens and deduplicate by ``doc_id``, preferring a deletion, then the row with the most tokens."""
    require_columns(
        changes.columns, ["doc_id", "text", "source", "lang"], "the changes"
    )
    is_deleted = (
        F.coalesce(F.col(deleted_column), F.lit(False))
        if deleted_column
        else F.lit(False)
    )
    normalized = changes.filter("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long"),
        F.col("source").cast("string"),
        F.col("lang").cast("string"),
        is_deleted.alias("deleted"),
        F.coalesce(F.when(~is_deleted, F.col("text").cast("binary")), F.lit(b"")).alias(
            "text"
        ),
    )
    counts = normalized.mapInArrow(
        partial(_count_tokens, vocabulary=vocabulary), _TOKEN_COUNT_SCHEMA
    )
    preferred_row = F.max(
        F.struct("deleted", "n_tokens", "n_bytes", "source", "lang")
    ).alias("winner")
    return counts.groupBy("doc_id").agg(preferred_row).select("doc_id", "winner.*")


def _aggregate_deltas(deltas: DataFrame, keys: list[str]) -> DataFrame:
    """Sum signed deltas by ``keys``, dropping groups whose measures all net to zero."""
    sums = deltas.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in MEASURE_COLUMNS]
    )
    return sums.filter(" OR ".join(f"{name} != 0" for name in MEASURE_COLUMNS))


def _new_commit(batch_id: str | None, vocabulary: Vocabulary) -> dict:
    return {
        "batch_id": batch_id,
        "tokenizer_version": vocabulary.version,
        "folder": uuid.uuid4().hex,
    }


class TokenLedger:
    """Document, token and byte totals stored in ``folder`` and updated one batch of changes at a time.

    Each batch tokenizes only its own documents. It retracts their previous counts, adds the new
    ones, and rolls these deltas up into the previous totals. Both tables are written to a new
    folder, and the batch becomes visible once its commit record is renamed into the log. A batch
    that is interrupted or conflicts with a concurrent commit leaves the totals unchanged and is
    safe to retry. Storage without atomic rename supports only one writer at a time.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder.rstrip("/")

    def _log(self) -> tuple[list[dict], str]:
        """Return the commits, oldest first, and the next log entry's path. Compaction commits have no batch id."""
        log_dir = f"{self._folder}/commits"
        entries = [
            f"{log_dir}/{name}" for name in storage.list_names(self._spark, log_dir)
        ]
        complete_entries = [
            entry for entry in entries if storage.is_complete(self._spark, entry)
        ]
        commits = [
            storage.read_json(self._spark, f"{entry}/commit.json")
            for entry in complete_entries
        ]
        return commits, f"{log_dir}/{len(entries):010d}"

    def _path(self, commit: dict, table: str) -> str:
        return f"{self._folder}/batches/{commit['folder']}/{table}"

    def _read(self, commits: list[dict], table: str, schema: str) -> DataFrame:
        return self._spark.read.schema(schema).parquet(
            *[self._path(commit, table) for commit in commits]
        )

    def _held(self, commits: list[dict], version: str) -> DataFrame:
        """Read the latest compaction and subsequent deltas, which sum to each document's current counts."""
        version_commits = [
            commit for commit in commits if commit["tokenizer_version"] == version
        ]
        last_compaction = max(
            (
                i
                for i, commit in enumerate(version_commits)
                if commit["batch_id"] is None
            ),
            default=0,
        )
        return self._read(version_commits[last_compaction:], "deltas", _DELTA_SCHEMA)

    def batch_ids(self) -> list[str]:
        """Return the committed batch ids, oldest first."""
        return [
            commit["batch_id"]
            for commit in self._log()[0]
            if commit["batch_id"] is not None
        ]

    def totals(self) -> DataFrame:
        """Return ``n_docs``, ``n_tokens`` and ``n_bytes`` by ``source``, ``lang`` and ``tokenizer_version``."""
        return self._read(self._log()[0][-1:], "totals", _TOTALS_SCHEMA)

    def apply(
        self,
        batch_id: str,
        changes: DataFrame,
        vocabulary: Vocabulary,
        deleted_column: str | None = None,
    ) -> bool:
        """Upsert and delete documents for one tokenizer version. Return False if the batch is already committed.

        ``changes`` must have ``doc_id``, ``text``, ``source`` and ``lang``. Rows where
        ``deleted_column`` is true are deletions; all others are upserts. Deleting an unknown
        document or upserting an unchanged one is a no-op. For duplicate ids, a deletion takes
        precedence, then the row with the most tokens. A null text has zero tokens, a null source or
        language forms its own group, rows with a null id are dropped, and empty batches are committed.
        """
        commits, entry_path = self._log()
        if any(commit["batch_id"] == batch_id for commit in commits):
            return False
        commit = _new_commit(batch_id, vocabulary)
        counts = _count_and_deduplicate_changes(changes, vocabulary, deleted_column)
        deltas = self._write_deltas(
            commit, counts, self._held(commits, vocabulary.version)
        )
        totals = self._read(commits[-1:], "totals", _TOTALS_SCHEMA).unionByName(
            deltas.drop("doc_id")
        )
        self._commit(entry_path, commit, _aggregate_deltas(totals, GROUP_KEYS))
        return True

    def compact(self, vocabulary: Vocabulary) -> None:
        """Compact a tokenizer version's deltas into one row per document so that later batches read less data.

        Rows are sorted by id so a batch can skip files outside its id range. The totals and
        committed batch ids are unchanged, and no files are deleted.
        """
        (commits, entry_path), commit = self._log(), _new_commit(None, vocabulary)
        compacted = _aggregate_deltas(
            self._held(commits, vocabulary.version), ["doc_id", *GROUP_KEYS]
        )
        compacted.orderBy("doc_id").write.parquet(self._path(commit, "deltas"))
        self._commit(
            entry_path, commit, self._read(commits[-1:], "totals", _TOTALS_SCHEMA)
        )

    @tidies_up
    def _write_deltas(
        self, commit: dict, counts: DataFrame, existing: DataFrame
    ) -> DataFrame:
        counts = stored(counts)
        in_range = F.col("doc_id").between(
            *map(F.lit, counts.agg(F.min("doc_id"), F.max("doc_id")).first())
        )
        retracted = semi_join_docs(existing.filter(in_range), counts).withColumns(
            {name: -F.col(name) for name in MEASURE_COLUMNS}
        )
        constants = {
            "tokenizer_version": F.lit(commit["tokenizer_version"]),
            "n_docs": F.lit(1),
        }
        added = counts.filter("NOT deleted").drop("deleted").withColumns(constants)
        _aggregate_deltas(
            retracted.unionByName(added), ["doc_id", *GROUP_KEYS]
        ).write.parquet(self._path(commit, "deltas"))
        return self._read([commit], "deltas", _DELTA_SCHEMA)

    def _commit(self, entry_path: str, commit: dict, totals: DataFrame) -> None:
        totals.write.parquet(self._path(commit, "totals"))
        staging = storage.StagingFolder(self._spark, f"{self._folder}/pending")
        storage.write_json(self._spark, f"{staging.path}/commit.json", commit)
        storage.write_text(self._spark, f"{staging.path}/{storage.COMPLETE_MARKER}")
        if not staging.publish(entry_path):
            raise JobError(
                f"Another batch was committed meanwhile to {self._folder}; try again"
            )
