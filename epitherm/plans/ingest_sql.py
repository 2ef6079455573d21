"""DuckDB reference queries for the CSV jobs. These queries validate integers in double precision."""

from pyspark.sql.types import StructField, StructType

from epitherm.functions.csv_text import MISSING_TOKENS
from epitherm.sources.schemas import CASE_LINE, UPLOAD_FEATURES

_FIELD = '"(?:[^"]|"")*"|[^",]*'


def _split_fields_sql(line: str) -> str:
    """Build SQL that splits a CSV line into unquoted fields, or returns null if the quoting is malformed."""
    return f"""CASE WHEN regexp_full_match({line} || ',', '(?:(?:{_FIELD}),)*')
        THEN list_transform(regexp_extract_all({line} || ',', '({_FIELD}),', 1),
                            lambda f: CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END) END"""


def _field_text_sql(position: int | str) -> str:
    """Build SQL that returns the field at a 1-based position, or null if it is a missing-value token."""
    return f"CASE WHEN fields[{position}] NOT IN {MISSING_TOKENS} THEN fields[{position}] END"


def _parse_number_sql(text: str) -> str:
    return rf"""CASE WHEN regexp_full_match({text}, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
        AND isfinite(TRY_CAST({text} AS DOUBLE)) THEN TRY_CAST({text} AS DOUBLE) END"""


def _parse_value_sql(text: str, field: StructField) -> str:
    data_type = field.dataType.simpleString()
    number_expr = _parse_number_sql(text)
    integer_expr = f"CASE WHEN ({number_expr}) % 1 = 0 THEN TRY_CAST({number_expr} AS {data_type}) END"
    return {"string": text, "double": number_expr}.get(data_type, integer_expr)


def _parse_columns_sql(schema: StructType, text_exprs: list[str]) -> str:
    """Build a select list that parses each column from its text expression and adds a ``bad_number`` flag."""
    value_exprs = [
        _parse_value_sql(text, field) for text, field in zip(text_exprs, schema)
    ]
    parse_failed_expr = " OR ".join(
        f"({text} IS NOT NULL AND {value} IS NULL)"
        for text, value in zip(text_exprs, value_exprs)
    )
    return ", ".join(
        [
            *(f"{value} AS {name}" for value, name in zip(value_exprs, schema.names)),
            f"{parse_failed_expr} AS bad_number",
        ]
    )


PARSED_CASE_LINES = f"""
WITH records AS (
    SELECT line_id, {_split_fields_sql("raw_line")} AS fields FROM incidence_csv_lines
    WHERE replace(raw_line, ' ', '') <> '' AND NOT starts_with(raw_line, 'dim_time')),
typed AS (SELECT *, {_parse_columns_sql(CASE_LINE, [_field_text_sql(n + 1) for n in range(len(CASE_LINE))])} FROM records),
judged AS (
    SELECT *, CASE WHEN fields IS NULL OR len(fields) > 10 THEN 'malformed'
                   WHEN bad_number THEN 'bad_number' ELSE 'ok' END AS status FROM typed)
SELECT line_id, status, {", ".join(f"CASE WHEN status = 'ok' THEN {name} END AS {name}" for name in CASE_LINE.names)}
FROM judged"""

_FEATURE_TEXTS = [
    _field_text_sql(f"list_position(header, '{name}')")
    for name in UPLOAD_FEATURES.names
]

_WITH_UPLOADS = rf"""
WITH split AS (
    SELECT upload_id, list_filter(regexp_split_to_array(coalesce(csv_text, ''), '\r?\n'), lambda l: l <> '') AS lines
    FROM scoring_uploads),
files AS (SELECT *, {_split_fields_sql("lines[1]")} AS header FROM split),
numbered AS (SELECT upload_id, header, unnest(lines[2:]) AS line, unnest(range(len(lines) - 1)) AS row_no FROM files),
records AS (SELECT *, {_split_fields_sql("line")} AS fields FROM numbered),
typed AS MATERIALIZED (SELECT *, {_parse_columns_sql(UPLOAD_FEATURES, _FEATURE_TEXTS)} FROM records),
findings AS (
    SELECT upload_id, count(*) AS line_count, bool_or(bad_number) AS bad_number,
           bool_or(header IS NULL OR fields IS NULL OR len(fields) > len(header)) AS malformed
    FROM typed GROUP BY upload_id),
headers AS (
    SELECT upload_id, list_filter({UPLOAD_FEATURES.names}, lambda name: list_position(header, name) IS NULL) AS absent
    FROM files),
verdicts AS (
    SELECT upload_id,
           CASE WHEN line_count IS NULL THEN 'empty' WHEN malformed THEN 'malformed'
                WHEN len(absent) > 0 THEN 'missing_columns' WHEN bad_number THEN 'bad_number' ELSE 'ok' END AS status,
           coalesce(line_count, 0) AS row_count, absent AS missing_columns
    FROM headers LEFT JOIN findings USING (upload_id))"""

UPLOAD_VALIDATION_RESULTS = f"{_WITH_UPLOADS} SELECT * FROM verdicts"

ALIGNED_UPLOAD_ROWS = f"""{_WITH_UPLOADS}
SELECT upload_id, CAST(row_no AS INTEGER) AS row_no, {", ".join(UPLOAD_FEATURES.names)}
FROM typed JOIN verdicts USING (upload_id) WHERE status = 'ok'"""

UPLOAD_COLUMN_TYPES = f"""{_WITH_UPLOADS},
named AS (
    SELECT upload_id, header, fields, unnest(list_distinct(header)) AS column_name
    FROM typed JOIN verdicts USING (upload_id) WHERE status <> 'malformed'),
cells AS (SELECT upload_id, column_name, {_field_text_sql("list_position(header, column_name)")} AS text FROM named),
file_columns AS (
    SELECT upload_id, column_name, count(*) AS line_count, count(*) - count(text) AS null_count,
           CASE WHEN bool_and(coalesce(regexp_full_match(text, ' *[+-]?[0-9]+ *'), false)) THEN 'integer'
                WHEN count(text) = count({_parse_number_sql("text")}) THEN 'float' ELSE 'text' END AS inferred_type
    FROM cells GROUP BY upload_id, column_name)
SELECT column_name, inferred_type, count(*) AS upload_count, CAST(sum(line_count) AS BIGINT) AS row_count,
       CAST(sum(null_count) AS BIGINT) AS null_count
FROM file_columns GROUP BY column_name, inferred_type"""
