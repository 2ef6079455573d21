"""Jobs that ingest raw source files: NetCDF grids, CSV case files and CSV reference lists.

Jobs that create an input table in the data directory fail if that table already exists.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epitherm import storage
from epitherm.errors import MissingInputError, require_columns
from epitherm.operators import case_files
from epitherm.operators.archive import flatten_tiles
from epitherm.operators.case_files import ExtraColumn
from epitherm.operators.places import build_place_table
from epitherm.operators.ranking import add_row_numbers
from epitherm.operators.revisions import READING_KEY
from epitherm.session import cached, run_concurrently
from epitherm.sources import csv_files
from epitherm.sources.inputs import Inputs, get_parse_partition_count
from epitherm.sources.netcdf import decode_file_contents, read_grid_files
from epitherm.sources.schemas import (
    CASE_FILES,
    CENTROIDS,
    DECODED_READINGS,
    GRID,
    GRID_FILES,
    IMPORTED_REPORTS,
    ISO_CODES,
    REPORTS,
    Table,
)
from epitherm.sources.workspace import Workspace

__all__ = [
    "import_grid_files",
    "decode_grid_files",
    "import_case_files",
    "import_place_lists",
]

# Mappings from source CSV headers to column names for the country lists.
ISO_HEADERS = {"name": "name", "alpha-2": "alpha_2", "country-code": "country_code"}
CENTROID_HEADERS = {"ISO": "iso", "latitude": "latitude", "longitude": "longitude"}


def _create_input_table(df: DataFrame, data_dir: str, table: Table) -> DataFrame:
    """Write a new input table and read it back. An empty directory left by a failed import does not block a retry."""
    inputs = Inputs(df.sparkSession, data_dir)
    existing_files = storage.list_names(inputs.spark, inputs.path(table))
    df.write.parquet(
        inputs.path(table), mode="errorifexists" if existing_files else "append"
    )
    return inputs.read_all_columns(table, required=[])


def import_grid_files(
    spark: SparkSession, data_dir: str, source: str, variable: str = "t2m"
) -> DataFrame:
    """Create the temperature grid from NetCDF files of monthly or daily means in Kelvin.

    Where files overlap, the file whose path sorts last takes precedence.
    """
    return _create_input_table(
        deduplicate_by_release(read_grid_files(spark, source, variable), "path"),
        data_dir,
        GRID,
    )


def deduplicate_by_release(readings: DataFrame, release_column: str) -> DataFrame:
    """Keep the reading with the highest ``release_column`` per time and cell, even if its temperature is missing."""
    return readings.groupBy(*READING_KEY).agg(
        F.max_by("t2m", release_column).alias("t2m")
    )


def decode_grid_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode the NetCDF files in the grid_files table, and write one reading per file, time and cell.

    Packed values are unpacked and fill values become null. A file that is not classic NetCDF, is
    truncated or has no temperature data is quarantined in full, with a rejection reason.
    """
    inputs = Inputs(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    with cached(
        decode_file_contents(inputs.spread(inputs.read(GRID_FILES), GRID_FILES))
    ) as tiles:
        decode_errors = tiles.filter("problem IS NOT NULL").selectExpr(
            "tile_id AS file_id", "problem AS reason"
        )
        rejected_files = workspace.write_result("refused_grid_files", decode_errors)
        readings = workspace.write(
            DECODED_READINGS,
            flatten_tiles(tiles).withColumnRenamed("tile_id", "file_id"),
        )
    workspace.report(
        "grid_files",
        {"refused_files": rejected_files.count(), "readings": readings.count()},
    )
    return readings


def _read_case_files(spark: SparkSession, source: str) -> DataFrame:
    """Read the files at ``source`` into the case_files schema, assigning file IDs in path order."""
    if not storage.exists(spark, source):
        raise MissingInputError(f"Case files not found at {source}")
    files = spark.read.format("binaryFile").load(source)
    file_ids = add_row_numbers(files.select("path").orderBy("path"), "file_id")
    return files.join(file_ids, "path").selectExpr(
        "file_id", "path AS file_name", "CAST(content AS STRING) AS csv_text"
    )


def write_imported_reports(
    inputs: Inputs, workspace: Workspace, source: str | None = None
) -> tuple[DataFrame, list[ExtraColumn]]:
    """Overwrite the imported reports and both quarantine tables, and return the reports and their extra columns."""
    spark = inputs.spark
    files = _read_case_files(spark, source) if source else inputs.read(CASE_FILES)
    with cached(
        case_files.parse_records(
            files, get_parse_partition_count(spark, source or inputs.path(CASE_FILES))
        )
    ) as parsed:
        file_errors = files.select("file_id", "file_name").join(
            case_files.find_rejected_files(parsed), "file_id"
        )
        rejected_files = workspace.write_result("refused_case_files", file_errors)
        records = case_files.exclude_rejected_files(parsed, rejected_files)
        valid_records = records.filter("problem IS NULL")
        invalid_records = records.filter("problem IS NOT NULL").selectExpr(
            "file_id", "row_no", "raw_record", "problem AS reason"
        )
        extra_columns, rejected_records = run_concurrently(
            spark,
            lambda: case_files.infer_extra_columns(valid_records),
            lambda: workspace.write_result("refused_case_records", invalid_records),
        )
        reports = workspace.write_result(
            IMPORTED_REPORTS.name,
            case_files.build_numbered_reports(valid_records, extra_columns),
        )
    import_summary = {
        "reports": reports.count(),
        "refused_files": dict(rejected_files.groupBy("reason").count().collect()),
        "refused_records": dict(rejected_records.groupBy("reason").count().collect()),
        "further_columns": {
            column.stored_as: "number" if column.is_numeric else "text"
            for column in extra_columns
        },
    }
    workspace.report("case_files", import_summary)
    return reports, extra_columns


def import_case_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    source: str | None = None,
    as_input: bool = False,
) -> DataFrame:
    """Parse CSV case files from ``source`` or the case_files table into numbered, typed reports.

    Headers are lowercased and must include the year, place and rate columns. Files with malformed
    quoting and records with too many fields or an invalid number are quarantined with a rejection
    reason. The written table stores each extra column separately, as numeric if all its values are
    numbers; the returned DataFrame collapses them to keep a fixed schema. ``as_input`` also writes
    the reports to incidence_reports in the data directory. Each file must be smaller than 2 GB.
    """
    reports, extra_columns = write_imported_reports(
        Inputs(spark, data_dir), Workspace(spark, output_dir), source
    )
    if as_input:
        _create_input_table(reports.drop("file_id"), data_dir, REPORTS)
    return case_files.collapse_extra_columns(reports, extra_columns)


def import_place_lists(
    spark: SparkSession, data_dir: str, iso_source: str, centroid_source: str
) -> DataFrame:
    """Create the country code and centroid tables from CSV, and return the resulting place reference table.

    Codes are read as strings, so ``NA`` is not treated as null and ``004`` keeps its leading zeros.
    """

    def read_reference_csv(source: str, header_mapping: dict[str, str]) -> DataFrame:
        raw_df = csv_files.read_text_columns(
            spark, source, list(header_mapping), one_record_per_line=True
        )
        require_columns(raw_df.columns, header_mapping, source)
        numbered_df = csv_files.numbered_in_file_order(raw_df, "line_no")
        return numbered_df.select(
            "line_no",
            *[F.col(header).alias(name) for header, name in header_mapping.items()],
        )

    iso_codes = read_reference_csv(iso_source, ISO_HEADERS)
    centroids = csv_files.with_types(
        read_reference_csv(centroid_source, CENTROID_HEADERS), CENTROIDS.schema[2:]
    )
    return build_place_table(
        _create_input_table(iso_codes, data_dir, ISO_CODES),
        _create_input_table(centroids, data_dir, CENTROIDS),
    )
