"""Merge-on-read storage for reports: an immutable base table plus an append-only correction log."""

from dataclasses import replace

from pyspark.sql import DataFrame

from epitherm.columns import RECORD_ID
from epitherm.operators.revisions import (
    CORRECTION_VERSION,
    upsert_changes,
    get_latest_records,
)
from epitherm.sources.schemas import STORED_REPORTS, Table
from epitherm.sources.versioned_table import VersionedTable
from epitherm.sources.workspace import Workspace


class CorrectedReports:
    """A merge-on-read reports table; ingesting a correction appends one row regardless of table size.

    Reads resolve each record to its highest version, so duplicate, out-of-order and partial
    writes to the log are safe. A withdrawal is retained as a versioned tombstone, so that an
    older, late-arriving correction cannot restore the record.
    """

    def __init__(self, workspace: Workspace):
        self._workspace = workspace
        self._base = VersionedTable(workspace, STORED_REPORTS)

    def _log(self) -> Table:
        return replace(
            STORED_REPORTS, name=f"report_corrections/since_v{self._base.version()}"
        )

    def _merged(self) -> DataFrame:
        log_df = self._workspace.read_or_empty(self._log())
        return upsert_changes(
            self._base.read(), log_df, log_df.count(), [RECORD_ID], CORRECTION_VERSION
        )

    def read(self) -> DataFrame:
        """Return the non-withdrawn records, each with the ``correction_id`` that last changed it."""
        return self._merged().filter("withdrawn IS NOT TRUE")

    def take_in(self, corrections_df: DataFrame, originals_df: DataFrame) -> None:
        """Append each record's latest correction unless already logged; the first call stores ``originals_df``."""
        if self._base.version() is None:
            self._base.publish(
                1, self._base.read().unionByName(originals_df, allowMissingColumns=True)
            )
        latest_df = get_latest_records(corrections_df, [RECORD_ID], CORRECTION_VERSION)
        log_table = self._log()
        new_df = latest_df.join(
            self._workspace.read_or_empty(log_table), "correction_id", "left_anti"
        )
        new_df.write.parquet(self._workspace.path(log_table.name), mode="append")

    def compact(self) -> None:
        """Merge the log into a new base version, which starts with its own empty log."""
        self._base.publish(self._base.version() + 1, self._merged())
