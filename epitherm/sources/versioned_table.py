"""A table stored as full snapshots, which stays readable while a new version is written."""

from collections import deque

from pyspark.sql import DataFrame

from epitherm import storage
from epitherm.functions.values import create_local_df
from epitherm.sources.schemas import Table
from epitherm.sources.workspace import Workspace

# Each run retains this many of the versions it wrote, so that in-flight reads can finish.
RETAINED_VERSIONS = 10


class VersionedTable:
    """Snapshots in directories named ``v<number>-<random>``; the latest one with a success marker is current.

    Nothing is overwritten, so a new version replaces the old one atomically.
    """

    def __init__(self, workspace: Workspace, table: Table):
        self._spark = workspace.spark
        self._folder = workspace.path(table.name)
        self._schema = table.schema
        self._own_versions: deque[storage.StagingFolder] = deque()

    def _current(self) -> str | None:
        names = (
            name
            for name in reversed(storage.list_names(self._spark, self._folder))
            if name.startswith("v")
        )
        return next(
            (
                name
                for name in names
                if storage.is_complete(self._spark, f"{self._folder}/{name}")
            ),
            None,
        )

    def version(self) -> int | None:
        """Return the current version number, or None if nothing has been published."""
        current = self._current()
        return int(current[1:].partition("-")[0]) if current else None

    def read(self) -> DataFrame:
        """Read the current version, returning an empty DataFrame if nothing has been published."""
        if current := self._current():
            return self._spark.read.schema(self._schema).parquet(
                f"{self._folder}/{current}"
            )
        return create_local_df(self._spark, [], self._schema)

    def publish(self, version: int, df: DataFrame) -> None:
        """Write ``df`` as the given version."""
        version_dir = storage.StagingFolder(
            self._spark, self._folder, prefix=f"v{version:010d}-"
        )
        df.select(self._schema.names).write.parquet(version_dir.path)
        self._own_versions.append(version_dir)
        if len(self._own_versions) > RETAINED_VERSIONS:
            self._own_versions.popleft().discard()
