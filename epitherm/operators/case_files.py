"""Parse whole CSV case files into numbered, typed reports, including any extra columns.

Each file is split into records by the task that reads it. The records are then shuffled in chunks
that include the header, so even a file with a third of all records is parsed across all tasks.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epitherm.columns import (
    CLIMATE_COLUMNS,
    LABEL,
    PREDICTION,
    PROBABILITY,
    RATE,
    RECORD_ID,
    REPORT_PLACE,
    REPORT_YEAR,
    SPLIT,
)
from epitherm.errors import UnusableDataError
from epitherm.functions.csv_text import csv_records, parse_number, unless_missing
from epitherm.functions.values import array_literal, quoted
from epitherm.operators.csv_records import (
    BAD_NUMBER,
    MALFORMED,
    header_chunks,
    typed_records,
)
from epitherm.operators.joins import distinct_join_keys
from epitherm.operators.ranking import add_row_numbers
from epitherm.sources.schemas import CASE_LINE

REQUIRED_COLUMNS = (REPORT_YEAR, REPORT_PLACE, RATE)
MAX_EXTRA_COLUMNS = 1_000

# Extra columns with these names are renamed to avoid colliding with columns that jobs add to the reports.
_RESERVED_COLUMNS = {
    RECORD_ID,
    "file_id",
    *CLIMATE_COLUMNS,
    LABEL,
    SPLIT,
    PREDICTION,
    PROBABILITY,
}


@dataclass(frozen=True)
class ExtraColumn:
    """A column outside the declared schema, with its source name, stored name and inferred type."""

    name: str
    stored_as: str
    is_numeric: bool
    has_values: bool


def parse_records(files: DataFrame, num_partitions: int) -> DataFrame:
    """Parse ``csv_text`` into one row per record; a file without records yields one row with a null ``row_no``.

    ``file_problem`` holds a file-level error detected on the row, and ``problem`` a record-level
    error. ``further`` maps extra column names to their string values.
    """
    records = files.select(
        "file_id", csv_records(F.coalesce("csv_text", F.lit(""))).alias("lines")
    )
    chunks = header_chunks(records, "file_id", num_partitions).withColumn(
        "header", F.transform("header", F.lower)
    )
    metadata = _header_metadata_columns()
    parsed = typed_records(
        chunks.withColumns(metadata),
        CASE_LINE,
        "file_id",
        "row_no",
        "line",
        "fields",
        *metadata,
    )

    is_record = F.col("line").isNotNull()
    file_error = (
        F.when(F.col("further_names").isNull(), "no_readable_header")
        .when(is_record & F.col("fields").isNull(), "broken_quoting")
        .when(F.col("lacking") != "", F.concat(F.lit("missing_columns: "), "lacking"))
    )
    record_error = F.when(F.size("fields") > F.col("width"), MALFORMED).when(
        F.col(BAD_NUMBER), BAD_NUMBER
    )
    extra_values = F.transform(
        "further_positions", lambda position: unless_missing(F.get("fields", position))
    )
    return parsed.select(
        "file_id",
        F.when(is_record, F.col("row_no")).alias("row_no"),
        *CASE_LINE.names,
        F.map_from_arrays("further_names", extra_values).alias("further"),
        file_error.alias("file_problem"),
        record_error.alias("problem"),
        F.when(record_error.isNotNull(), F.col("line")).alias("raw_record"),
    )


def _header_metadata_columns() -> dict[str, Column]:
    """Build the columns derived from ``header``. The search is quadratic in its width, so it is not run per record."""
    names = F.array_except("header", array_literal(CASE_LINE.names, "string"))
    return {
        "width": F.size("header"),
        "lacking": F.array_join(
            F.array_except(array_literal(REQUIRED_COLUMNS, "string"), "header"), ", "
        ),
        "further_names": names,
        "further_positions": F.transform(
            names, lambda name: F.array_position("header", name).cast("int") - 1
        ),
    }


def find_rejected_files(records: DataFrame) -> DataFrame:
    """Return the ``file_id`` and ``reason`` of each file with a file-level error."""
    return (
        records.filter("file_problem IS NOT NULL")
        .groupBy("file_id")
        .agg(F.min("file_problem").alias("reason"))
    )


def exclude_rejected_files(records: DataFrame, rejected_files: DataFrame) -> DataFrame:
    """Return the records of all files that are not in the stored table ``rejected_files``."""
    rejected_ids = distinct_join_keys(
        rejected_files, ["file_id"], rejected_files.count()
    )
    return records.filter("row_no IS NOT NULL").join(
        rejected_ids, "file_id", "left_anti"
    )


def infer_extra_columns(records: DataFrame) -> list[ExtraColumn]:
    """Infer the extra columns, in code point order; a column is numeric if all its non-null values are numbers."""
    entries = records.select(F.explode("further").alias("name", "text"))
    counts = entries.groupBy("name").agg(
        F.count("text"), F.count(parse_number(F.col("text")))
    )
    column_stats = sorted(counts.limit(MAX_EXTRA_COLUMNS + 1).collect())
    if len(column_stats) > MAX_EXTRA_COLUMNS:
        raise UnusableDataError(
            f"The case files have more than {MAX_EXTRA_COLUMNS} different further columns"
        )
    columns = []
    used_names = {*_RESERVED_COLUMNS, *(row["name"] for row in column_stats)}
    for name, value_count, numeric_count in column_stats:
        stored_as = name
        if name in _RESERVED_COLUMNS or not name[:1].isalnum():
            while stored_as in used_names:
                stored_as = f"further_{stored_as}"
            used_names.add(stored_as)
        columns.append(
            ExtraColumn(name, stored_as, value_count == numeric_count, value_count > 0)
        )
    return columns


def build_numbered_reports(
    records: DataFrame, extras: Sequence[ExtraColumn]
) -> DataFrame:
    """Number the records from 1 by file and position, and expand the extra columns into typed columns."""

    def extract(column: ExtraColumn) -> Column:
        text = F.try_element_at("further", F.lit(column.name))
        return (parse_number(text) if column.is_numeric else text).alias(
            column.stored_as
        )

    ordered = records.orderBy("file_id", "row_no").select(
        "file_id", *CASE_LINE.names, "further"
    )
    return add_row_numbers(ordered, RECORD_ID).select(
        RECORD_ID, "file_id", *CASE_LINE.names, *map(extract, extras)
    )


def _name_value_struct(column: ExtraColumn) -> Column:
    return F.struct(
        F.lit(column.name).alias("name"), F.col(quoted(column.stored_as)).alias("value")
    )


def collapse_extra_columns(
    reports: DataFrame, extras: Sequence[ExtraColumn]
) -> DataFrame:
    """Collapse non-null extra columns into arrays of names and values, giving the reports a fixed schema."""
    array_columns = []
    for kind, data_type, is_numeric in (
        ("number", "double", True),
        ("text", "string", False),
    ):
        matching_columns = [
            column for column in extras if column.is_numeric == is_numeric
        ]
        entries = F.array(*map(_name_value_struct, matching_columns))
        typed = entries.cast(f"array<struct<name: string, value: {data_type}>>")
        non_null = F.filter(typed, lambda entry: entry["value"].isNotNull())
        array_columns += [
            non_null["name"].alias(f"{kind}_names"),
            non_null["value"].alias(f"{kind}_values"),
        ]
    return reports.select(RECORD_ID, "file_id", *CASE_LINE.names, *array_columns)
