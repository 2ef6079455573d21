"""Readers for the input tables in a data directory. NaN is converted to null on read."""

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epitherm import storage
from epitherm.errors import MissingInputError, require_columns
from epitherm.functions.values import quoted, nan_to_null
from epitherm.session import get_parallel_task_count
from epitherm.sources.schemas import Table

# Input size per core: below the minimum Spark plans too few tasks, and above the maximum it plans
# enough. In between, parallelism depends on the number of row groups in the files.
MIN_SPLIT_BYTES = 4 * 1024 * 1024
MAX_SPLIT_BYTES = 128 * 1024 * 1024

RAW_BYTES_PER_TASK = 32 * 1024 * 1024


def scan_uses_all_cores(scan_df: DataFrame, path: str) -> bool:
    """Return whether scanning ``path`` yields at least one non-empty partition per core."""
    num_cores = scan_df.sparkSession.sparkContext.defaultParallelism
    bytes_per_core = storage.size_in_bytes(scan_df.sparkSession, path) / num_cores
    if MIN_SPLIT_BYTES <= bytes_per_core < MAX_SPLIT_BYTES:
        return scan_df.select(F.spark_partition_id()).distinct().count() >= num_cores
    return bytes_per_core >= MAX_SPLIT_BYTES


def get_parse_partition_count(spark: SparkSession, path: str) -> int:
    """Return the partition count for parsing the raw text at ``path``, scaled to its size."""
    return max(
        get_parallel_task_count(spark),
        storage.size_in_bytes(spark, path) // RAW_BYTES_PER_TASK,
    )


def repartition_across_cores(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition to one partition per core; hashing on ``keys``, if given, avoids the round-robin sort."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *keys)


class Inputs:
    """A directory that holds each input table as ``<name>.parquet``, either a single file or a directory."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")

    def path(self, table: Table) -> str:
        """Return the table's expected path."""
        return f"{self.data_dir}/{table.name}.parquet"

    def has(self, table: Table) -> bool:
        """Return whether the table exists."""
        return storage.exists(self.spark, self.path(table))

    def require(self, table: Table) -> str:
        """Return the table's path, raising ``MissingInputError`` if it does not exist."""
        if not self.has(table):
            raise MissingInputError(
                f"Input table {table.name} not found at {self.path(table)}"
            )
        return self.path(table)

    def read(self, table: Table) -> DataFrame:
        """Read the table with its declared schema."""
        return nan_to_null(
            self.spark.read.schema(table.schema).parquet(self.require(table)),
            table.never_missing,
        )

    def read_all_columns(self, table: Table, required: Sequence[str]) -> DataFrame:
        """Read all stored columns, casting those in the declared schema to their declared types."""
        df = nan_to_null(
            self.spark.read.parquet(self.require(table)), table.never_missing
        )
        require_columns(df.columns, required, table.name)
        stored_types = {field.name: field.dataType for field in df.schema}
        casts = {
            field.name: df[quoted(field.name)].cast(field.dataType)
            for field in table.schema
            if stored_types.get(field.name, field.dataType) != field.dataType
        }
        return df.withColumns(casts) if casts else df

    def spread(self, df: DataFrame, table: Table) -> DataFrame:
        """Repartition ``df`` for compute-heavy work, unless the scan of ``table`` already uses all cores."""
        if scan_uses_all_cores(self.read(table), self.path(table)):
            return df
        return repartition_across_cores(
            df, *[name for name in table.schema.names[:1] if name in df.columns]
        )

    def stream(self, table: Table, files_per_batch: int) -> DataFrame:
        """Read the table as a file stream with its declared schema, regardless of file age."""
        self.require(table)
        reader = self.spark.readStream.options(
            maxFileAge="36500d", maxFilesPerTrigger=files_per_batch
        )
        # Use a glob, which can also match a single file; a plain path must be a directory.
        df = reader.schema(table.schema).parquet(
            f"{self.data_dir}/{{{table.name}.parquet}}"
        )
        return nan_to_null(df, table.never_missing)

    def stream_columns(self, table: Table) -> list[str]:
        """Return the declared columns present in the files, or all of them if no file has arrived yet."""
        if not self.read(table).inputFiles():
            return table.schema.names
        stored_columns = self.spark.read.parquet(self.path(table)).columns
        return [name for name in table.schema.names if name in stored_columns]

    def fingerprint(self, *tables: Table) -> str:
        """Return a short hash of the tables' paths, sizes and modification times."""
        spark = self.spark
        paths = [self.path(table) for table in tables if self.has(table)]
        metadata = [
            (
                path,
                storage.size_in_bytes(spark, path),
                storage.get_modification_time(spark, path),
            )
            for path in paths
        ]
        return hashlib.sha256(repr(metadata).encode()).hexdigest()[:16]
