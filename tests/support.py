"""Test helpers for writing input tables and comparing results."""

import json
import math
import threading
from collections.abc import Iterable, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from epitherm.sources import schemas

NAN = float("nan")
PYTHON_PLAN_NODE_PATTERN = "BatchEvalPython|ArrowEvalPython|MapInArrow|MapInPandas"

INPUT_TABLES = (
    schemas.REPORTS,
    schemas.CORRECTIONS,
    schemas.CSV_LINES,
    schemas.GRID,
    schemas.ARCHIVE,
    schemas.DELIVERIES,
    schemas.ISO_CODES,
    schemas.CENTROIDS,
    schemas.DISTRICTS,
    schemas.REQUESTS,
    schemas.UPLOADS,
)


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def write_table(
    data_dir, table: schemas.Table, rows: Iterable[Mapping | Sequence], part: int = 0
) -> None:
    """Write one part file of an input table. Each row is a full tuple or a mapping; omitted columns are null."""
    folder = Path(data_dir) / f"{table.name}.parquet"
    folder.mkdir(parents=True, exist_ok=True)
    records = [
        (
            row
            if isinstance(row, Mapping)
            else dict(zip(table.schema.names, row, strict=True))
        )
        for row in rows
    ]

    # Write, then rename, so a running stream never sees a partial file. Spark ignores underscore-prefixed files.
    pq.write_table(
        pa.Table.from_pylist(records, to_arrow_schema(table.schema)),
        folder / "_arriving",
    )
    (folder / "_arriving").replace(folder / f"part-{part:03d}.parquet")


def read_rows(data_dir, table: schemas.Table) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{table.name}.parquet").to_pylist()


def read_pandas(data_dir, table: schemas.Table) -> pd.DataFrame:
    return pd.read_parquet(Path(data_dir) / f"{table.name}.parquet")


def read_json(folder, name: str):
    return json.loads(Path(folder, name).read_text())


def from_pandas(spark: SparkSession, pdf: pd.DataFrame) -> DataFrame:
    """Convert a pandas DataFrame to a Spark DataFrame, replacing NaN with null."""
    return spark.createDataFrame(pa.Table.from_pandas(pdf, preserve_index=False))


def delete_last_commit(output_dir) -> None:
    """Delete a stream's latest checkpoint commit to simulate a crash between writing and committing a batch."""
    (commits_dir,) = Path(output_dir).glob("checkpoints/*/commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def copy_tables(source_dir, target_dir, *tables: schemas.Table) -> None:
    for table in tables:
        write_table(target_dir, table, read_rows(source_dir, table))


def list_data_files(folder) -> set[str]:
    """Return all Parquet paths. Spark uses new file names on every write, so an unchanged set means no rewrite."""
    return {str(path) for path in Path(folder).rglob("*.parquet")}


def run_sql(data_dir, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            path = Path(data_dir) / f"{table.name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE TABLE {table.name} AS FROM read_parquet('{files}')"
                )
        return connection.sql(query).to_arrow_table()


def to_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _row_sort_key(row: Sequence) -> tuple:
    """Return a key of exact values, then rounded floats, so floating-point error does not reorder rows."""
    exact_values = [
        repr(value) for value in row if not isinstance(value, (float, list))
    ]
    return exact_values, [round(value, 6) for value in row if isinstance(value, float)]


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_is_close, left, right))
    return left == right


def assert_same_rows(
    actual: DataFrame, expected: DataFrame | pa.Table | Iterable[Sequence]
) -> None:
    """Assert that rows match in any order. Floats are compared with a tolerance, and NaN never equals anything."""
    expected_rows = (
        to_tuples(expected)
        if isinstance(expected, (DataFrame, pa.Table))
        else list(expected)
    )
    actual_rows = to_tuples(actual)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for actual_row, expected_row in zip(
        sorted(actual_rows, key=_row_sort_key), sorted(expected_rows, key=_row_sort_key)
    ):
        assert _is_close(
            actual_row, expected_row
        ), f"{actual_row} instead of {expected_row}"


def assert_matches_sql(actual: DataFrame, data_dir, query: str) -> None:
    expected = run_sql(data_dir, query)
    assert (
        actual.schema.simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    ), expected.schema
    assert_same_rows(actual, expected)


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    is_positive = np.asarray(labels) == 1
    n_pos = is_positive.sum()
    n_neg = (~is_positive).sum()
    return (scores.rank().to_numpy()[is_positive].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * n_neg
    )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def repeated_losses(spark):
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    stop_event = threading.Event()

    def simulate_executor_losses():
        # Back off exponentially so the job can finish even on a slow machine.
        delay_seconds = 0.3
        while not stop_event.wait(delay_seconds):
            delay_seconds *= 1.2
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            for rdd_id in spark._jsc.getPersistentRDDs().keySet().toArray():
                spark_env.blockManager().removeRdd(rdd_id)

    thread = threading.Thread(target=simulate_executor_losses)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()
