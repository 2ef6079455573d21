"""Names and declared schemas of the input tables and of the tables shared between jobs."""

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from epitherm.columns import CELL_KEYS, CLIMATE_COLUMNS, DOMAIN_COLUMNS


@dataclass(frozen=True)
class Table:
    """A Parquet table definition: name, schema and partitioning.

    Small partitioned tables set a ``file_key`` to repartition by. Rows with the same key share a task
    and a file, so the many small files are written in parallel. Large tables are written without a shuffle.
    """

    name: str
    schema: StructType
    partition_by: str | None = None
    file_key: str | None = None
    never_missing: tuple[str, ...] = ()


def struct(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


BOOLEAN = BooleanType()
INT = IntegerType()
BIGINT = LongType()
FLOAT = FloatType()
DOUBLE = DoubleType()
STRING = StringType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()

_CELL = dict.fromkeys(CELL_KEYS, DOUBLE)
_DOMAIN = dict.fromkeys(DOMAIN_COLUMNS, DOUBLE)
_CLIMATE = dict.fromkeys(CLIMATE_COLUMNS, DOUBLE)
_READING = {"valid_time": DATE, **_CELL, "t2m": FLOAT}
_MEASURES = {
    "rainfall_mm": DOUBLE,
    "temperature_c": DOUBLE,
    "humidity_pct": DOUBLE,
    "population_density": DOUBLE,
    "altitude_m": DOUBLE,
    "cases_last_month": INT,
}
_REPORT = {
    "dim_time": INT,
    "dim_geo_code_m49": BIGINT,
    "rate_per_1000_nl": DOUBLE,
    **_MEASURES,
    "region": STRING,
}

# The schema of a case file line, and the columns required in an uploaded file.
CASE_LINE = struct(**_REPORT)
UPLOAD_FEATURES = struct(
    dim_time=INT, dim_geo_code_m49=BIGINT, **_MEASURES, region=STRING, **_CLIMATE
)

# Input tables, stored at <data_dir>/<name>.parquet.
REPORTS = Table("incidence_reports", struct(record_id=BIGINT, **_REPORT))
CORRECTIONS = Table(
    "incidence_corrections",
    struct(
        correction_id=BIGINT,
        issued_at=TIMESTAMP,
        record_id=BIGINT,
        withdrawn=BOOLEAN,
        **_REPORT,
    ),
)
CSV_LINES = Table(
    "incidence_csv_lines", struct(line_id=BIGINT, file_name=STRING, raw_line=STRING)
)
GRID = Table("climate_grid", struct(**_READING), never_missing=CELL_KEYS)
ARCHIVE = Table(
    "grid_archive",
    struct(
        tile_id=BIGINT,
        valid_time=DATE,
        latitudes=ArrayType(DOUBLE),
        longitudes=ArrayType(DOUBLE),
        t2m=ArrayType(ArrayType(FLOAT)),
    ),
)
DELIVERIES = Table(
    "grid_deliveries", struct(delivery_id=BIGINT, issued_at=TIMESTAMP, **_READING)
)
ISO_CODES = Table(
    "iso_codes",
    struct(line_no=BIGINT, name=STRING, alpha_2=STRING, country_code=STRING),
)
CENTROIDS = Table("country_centroids", struct(line_no=BIGINT, iso=STRING, **_CELL))
DISTRICTS = Table(
    "district_centroids",
    struct(district_id=BIGINT, m49=BIGINT, lat=DOUBLE, lon=DOUBLE, name=STRING),
)
REQUESTS = Table(
    "scoring_requests",
    struct(
        request_id=BIGINT,
        requested_at=TIMESTAMP,
        region=STRING,
        dim_geo_code_m49=BIGINT,
        dim_time=INT,
        **_CLIMATE,
        **_MEASURES,
        rate_per_1000_nl=DOUBLE,
        field_alert=BOOLEAN,
        remarks=STRING,
    ),
)
UPLOADS = Table(
    "scoring_uploads",
    struct(upload_id=BIGINT, uploaded_at=TIMESTAMP, file_name=STRING, csv_text=STRING),
)
CASE_FILES = Table(
    "case_files", struct(file_id=BIGINT, file_name=STRING, csv_text=STRING)
)
GRID_FILES = Table(
    "grid_files", struct(file_id=BIGINT, file_name=STRING, content=BinaryType())
)

# Output tables read by downstream jobs, stored at <output_dir>/<name>.
PLACES = Table(
    "place_reference", struct(m49=BIGINT, lat=DOUBLE, lon=DOUBLE, name=STRING)
)
GRID_AXES = Table("grid_axes", struct(axis=INT, value=DOUBLE))
DOMAIN_MONTHLY = Table(
    "domain_monthly",
    struct(valid_time=DATE, t2m_k=DOUBLE, t2m_c=DOUBLE, year=INT),
    "year",
    file_key="year",
)
DOMAIN_YEARLY = Table(
    "domain_yearly", struct(year=INT, **_DOMAIN), "year", file_key="year"
)
CLIMATE_FEATURES = Table(
    "climate_features",
    struct(year=INT, m49=BIGINT, **_CLIMATE),
    "year",
    file_key="(year, nvl(m49, 0) DIV 1000000)",
)
GRIDDED_YEARLY = Table(
    "gridded_yearly",
    struct(year=INT, **_CELL, reading_count=BIGINT, archive_count=BIGINT, t2m_c=DOUBLE),
    "year",
)
STORED_GRID = Table(
    "stored_grid",
    struct(**_READING, issued_at=TIMESTAMP, delivery_id=BIGINT, year=INT),
    "year",
)
QUARANTINED_DELIVERIES = Table(
    "quarantined_deliveries",
    struct(delivery_id=BIGINT, issued_at=TIMESTAMP, **_READING, issue_year=INT),
    "issue_year",
)
UPLOAD_COUNTS = Table(
    "upload_prediction_counts",
    struct(upload_id=BIGINT, prediction_outbreak=INT, row_count=BIGINT),
)
STORED_REPORTS = Table("stored_reports", CORRECTIONS.schema)
DECODED_READINGS = Table("decoded_readings", struct(file_id=BIGINT, **_READING))

# Any additional columns depend on the case files.
IMPORTED_REPORTS = Table(
    "imported_reports", struct(record_id=BIGINT, file_id=BIGINT, **_REPORT)
)
