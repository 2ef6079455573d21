"""The output directory through which jobs share tables, models and reports."""

import json
import logging
import uuid
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epitherm import storage
from epitherm.functions.values import quoted, create_local_df
from epitherm.session import get_parallel_task_count
from epitherm.sources.schemas import Table

log = logging.getLogger(__name__)


class Workspace:
    """An output directory in which each job writes only to its own named entries.

    Without ``output_dir`` the run is *standalone*: it gets a new directory in the cluster's shared
    storage and, since no upstream outputs exist there, builds its own dependencies.
    """

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        self.spark = spark
        self.standalone = output_dir is None
        if self.standalone:
            output_dir = (
                f"{storage.get_application_folder(spark)}/runs/{uuid.uuid4().hex}"
            )
        self.root = str(output_dir).rstrip("/")

    def for_whole_chain(self) -> "Workspace":
        """Return a workspace at the same root for an end-to-end job that shares nothing with other runs."""
        return Workspace(self.spark, self.root)

    def path(self, name: str) -> str:
        """Return the path of the named entry."""
        return f"{self.root}/{name}"

    def has(self, table: Table) -> bool:
        """Return whether the table was fully written; partial output from an interrupted write does not count."""
        return storage.is_complete(self.spark, self.path(table.name))

    def read(self, table: Table) -> DataFrame:
        """Read an existing table with its columns in schema order."""
        df = self.spark.read.schema(table.schema).parquet(self.path(table.name))
        return _select_schema_columns(df, table) if table.partition_by else df

    def read_or_empty(self, table: Table) -> DataFrame:
        """Read a table, or return an empty DataFrame if it does not exist yet, e.g. before a stream's first batch."""
        if storage.exists(self.spark, self.path(table.name)):
            return self.read(table)
        return create_local_df(self.spark, [], table.schema)

    def write(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite the entire table and read it back."""
        self._overwrite(table, df, "static")
        return self.read(table)

    def write_result(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Like ``write``, but take the table's schema from ``df``."""
        return self.write(Table(name, df.schema, partition_by), df)

    def replace_partitions(
        self, table: Table, df: DataFrame, partitions: Iterable[int] = ()
    ) -> DataFrame:
        """Overwrite only the partitions present in ``df`` and return the full table.

        Any partition listed in ``partitions`` that has no rows in ``df`` is truncated.
        """
        partition_paths = [
            f"{self.path(table.name)}/{table.partition_by}={value}"
            for value in partitions
        ]
        files_before = {
            path: storage.list_names(self.spark, path) for path in partition_paths
        }
        self._overwrite(table, df, "dynamic")
        for path, files in files_before.items():
            if files and files == storage.list_names(self.spark, path):
                empty_df = create_local_df(self.spark, [], table.schema).drop(
                    table.partition_by
                )
                empty_df.write.parquet(path, mode="overwrite")
        return self.read_or_empty(table)

    def report(self, name: str, results: Mapping) -> None:
        """Log a job's results and write them to ``reports/<name>.json``."""
        for key, value in results.items():
            log.info("%s, %s: %s", name, key, json.dumps(value))
        storage.write_json(self.spark, self.path(f"reports/{name}.json"), results)

    def _overwrite(self, table: Table, df: DataFrame, partition_mode: str) -> None:
        if table.file_key:
            df = df.repartition(
                get_parallel_task_count(self.spark), F.expr(table.file_key)
            )
        writer = _select_schema_columns(df, table).write.option(
            "partitionOverwriteMode", partition_mode
        )
        writer.parquet(
            self.path(table.name), mode="overwrite", partitionBy=table.partition_by
        )


def _select_schema_columns(df: DataFrame, table: Table) -> DataFrame:
    return df.selectExpr(*map(quoted, table.schema.names))


def records(summary_df: DataFrame) -> list[dict]:
    """Collect a summary as dicts for a report; its size must be bounded by a schema or the number of classes."""
    return [row.asDict() for row in summary_df.collect()]
