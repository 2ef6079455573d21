"""Upserts into a partitioned Parquet table, with recovery from interrupted writes."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epitherm import storage
from epitherm.operators.joins import can_broadcast
from epitherm.operators.revisions import upsert_changes, get_latest_records
from epitherm.sources.schemas import Table
from epitherm.sources.workspace import Workspace

PUBLISHED_MARKER = "_PUBLISHED"


@dataclass(frozen=True)
class KeyedTable:
    """A table that keeps the row with the highest ``version`` seen so far for each key.

    The partition column must be derived from the key and have low cardinality, such as a year.
    Only one job may write at a time. The table is readable by any Parquet reader.
    """

    workspace: Workspace
    table: Table
    keys: Sequence[str]
    version: Sequence[str]

    def read(self) -> DataFrame:
        """Read the table, returning an empty DataFrame if it does not exist yet."""
        return self.workspace.read_or_empty(self.table)

    def partition_sizes(self, changes_df: DataFrame) -> dict[int, int]:
        """Return the row count of ``changes_df`` for each affected partition."""
        return dict(changes_df.groupBy(self.table.partition_by).count().collect())

    def merge(self, changes_df: DataFrame, initial_df: DataFrame | None = None) -> None:
        """Upsert ``changes_df``, rewriting only the affected partitions.

        If the table does not exist yet, it is created in a single write from ``initial_df`` and
        the changes. Merges are idempotent and order-independent.
        """
        if self.workspace.has(self.table):
            self._finish_stopped_update()
            self._update(changes_df)
        elif initial_df is None:
            self.workspace.write(
                self.table, get_latest_records(changes_df, self.keys, self.version)
            )
        else:
            self.workspace.write(self.table, self._first_rows(initial_df, changes_df))

    def _first_rows(self, initial_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        missing_fields = [
            field for field in self.table.schema if field.name not in initial_df.columns
        ]
        df = initial_df.select(
            "*",
            *[
                F.lit(None).cast(field.dataType).alias(field.name)
                for field in missing_fields
            ],
        )
        change_counts = self.partition_sizes(changes_df)
        if can_broadcast(sum(change_counts.values())):
            return self._changed(df, changes_df, change_counts)

        # The join requires a shuffle, so exclude unchanged partitions from it.
        is_affected = F.col(self.table.partition_by).isin(list(change_counts))
        return self._changed(
            df.filter(is_affected), changes_df, change_counts
        ).unionByName(df.filter(~is_affected))

    def _update(self, changes_df: DataFrame) -> None:
        """Stage the updated partitions in full before publishing, because partition overwrite is not atomic."""
        change_counts = self.partition_sizes(changes_df)
        if not change_counts:
            return
        existing_df = self.read().filter(
            F.col(self.table.partition_by).isin(list(change_counts))
        )
        staging = storage.StagingFolder(self.workspace.spark, self._staging_area)
        self._changed(existing_df, changes_df, change_counts).write.parquet(
            staging.path, partitionBy=self.table.partition_by
        )
        self._publish(staging.path)
        staging.discard()

    def _finish_stopped_update(self) -> None:
        """Retry any interrupted partition overwrite from its staged data."""
        spark = self.workspace.spark
        for name in storage.list_names(spark, self._staging_area):
            staging_path = f"{self._staging_area}/{name}"
            if storage.is_complete(spark, staging_path) and not storage.exists(
                spark, f"{staging_path}/{PUBLISHED_MARKER}"
            ):
                self._publish(staging_path)

    def _changed(
        self,
        existing_df: DataFrame,
        changes_df: DataFrame,
        change_counts: dict[int, int],
    ) -> DataFrame:
        return upsert_changes(
            existing_df,
            changes_df,
            sum(change_counts.values()),
            self.keys,
            self.version,
        )

    def _publish(self, staging_path: str) -> None:
        spark = self.workspace.spark
        self.workspace.replace_partitions(
            self.table, spark.read.schema(self.table.schema).parquet(staging_path)
        )
        storage.write_text(spark, f"{staging_path}/{PUBLISHED_MARKER}")

    @property
    def _staging_area(self) -> str:
        return self.workspace.path(f"staging/{self.table.name}")
