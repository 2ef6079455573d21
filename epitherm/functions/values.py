"""Expression helpers for missing values, column names and literals."""

import json
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, FloatType, NumericType, StructType


def quoted(name: str) -> str:
    """Escape and backtick-quote a column name for use in SQL expressions."""
    return "`" + name.replace("`", "``") + "`"


def nan_to_null(df: DataFrame, exclude_cols: Sequence[str] = ()) -> DataFrame:
    """Replace NaN with null so that missing values have a single representation downstream.

    Spark sorts NaN above every number and propagates it through sums, whereas it skips nulls.
    Columns in ``exclude_cols`` pass through unchanged, which preserves predicate pushdown on them.
    """
    projection = []
    for field in df.schema:
        name = quoted(field.name)
        replace_nan = (
            isinstance(field.dataType, (DoubleType, FloatType))
            and field.name not in exclude_cols
        )
        projection.append(f"nanvl({name}, NULL) AS {name}" if replace_nan else name)
    return df.selectExpr(*projection)


def get_numeric_columns(schema: StructType) -> list[str]:
    """Return numeric column names in schema order; strings, booleans, dates and timestamps count as categorical."""
    return [field.name for field in schema if isinstance(field.dataType, NumericType)]


def select_as_doubles(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select the given columns and cast each to double."""
    return df.selectExpr(
        *[f"CAST({name} AS DOUBLE) AS {name}" for name in map(quoted, columns)]
    )


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 where the denominator is 0 or either value is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def running_total(name: str, partition_cols: Sequence[str], order_col: str) -> Column:
    """Return a column's cumulative sum, including the current row. Window partitions must be bounded in size."""
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum(name).over(window)


def to_sql_literal(number: float | int) -> str:
    """Format a number as a SQL expression that evaluates to exactly the same double or bigint."""
    return f"CAST('{number!r}' AS {'BIGINT' if isinstance(number, int) else 'DOUBLE'})"


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build an array as a single constant-folded literal instead of one expression per element."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, such as fitted statistics, without launching a task."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
