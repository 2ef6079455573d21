"""Intermediate tables in the scratch directory shared by all cluster nodes."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from epitherm import storage

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Check sizes from the first row onward, since a single row may hold megabytes.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
}

_scratch_tables: ContextVar[list[storage.StagingFolder]] = ContextVar("tables_made")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a new, unique path in the shared scratch directory."""
    return storage.StagingFolder(spark, storage.get_application_folder(spark)).path


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    was_disabled = spark.conf.get(SHUFFLE_CLEANUP_SETTING) != "true"
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        if was_disabled:
            spark.conf.set(SHUFFLE_CLEANUP_SETTING, "false")


def stored(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a compressed Parquet table, so later steps read only the columns they need.

    Shuffle cleanup is enabled for the write, since the upstream shuffle files are not needed afterwards.
    """
    spark = rows.sparkSession
    table = storage.StagingFolder(spark, storage.get_application_folder(spark))
    _scratch_tables.get([]).append(table)
    with _shuffle_cleanup_enabled(spark):
        rows.write.options(**_SMALL_ROW_GROUP_OPTIONS).parquet(
            table.path, compression="zstd"
        )
    return spark.read.schema(rows.schema).parquet(table.path)


def tidies_up[**P](operator: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate an operator to delete the scratch tables it creates, except those its result reads from."""

    @wraps(operator)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        token, referenced_dirs = _scratch_tables.set(tables := []), set()
        try:
            result = operator(*args, **kwargs)
            referenced_dirs = {file.split("/")[-2] for file in result.inputFiles()}
            return result
        finally:
            _scratch_tables.reset(token)
            for table in tables:
                if table.path.split("/")[-1] in referenced_dirs:
                    _scratch_tables.get([]).append(table)
                else:
                    table.discard()

    return wrapper
