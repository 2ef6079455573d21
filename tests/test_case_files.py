"""Test CSV case file imports and retraining from raw files."""

import csv
import io
import re

import pytest

from epitherm.errors import MissingInputError
from epitherm.operators.case_files import parse_records
from epitherm.plans.imports import import_case_files
from epitherm.plans.training import retrain_from_raw_files
from epitherm.sources import schemas
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    read_json,
    to_tuples,
    write_table,
)

KEY_HEADER = "dim_time,dim_geo_code_m49,rate_per_1000_nl"
ARRAY_COLUMNS = ["number_names", "number_values", "text_names", "text_values"]


def test_records_and_files_are_accepted_or_quarantined_with_reason(spark, data, output):
    # Synthetic files, most of them deliberately malformed.
    csv_texts = {
        1: None,
        2: "RATE_PER_1000_NL\n1\n",
        3: f'{KEY_HEADER},size\n2020,4,1,large\n2020,4,"1\n',
        4: f'{KEY_HEADER}\n2020,4,1"x"\n',
        5: f"{KEY_HEADER},size\n2020.5,4,1,large\n2020,4,1,5,6\n2019,047,NA, 1e1 ",
        6: KEY_HEADER,
        9: f'\ufeff"Note",{KEY_HEADER.upper()},dim_time,OUTBREAK,\r\n'
        '"a\r\n\n""b""",2020,4\r\n\r\n7,2021,4,1,x,0,\\\r\n',
    }
    write_table(
        data,
        schemas.CASE_FILES,
        [(file_id, None, text) for file_id, text in reversed(csv_texts.items())],
    )
    for _ in range(2):
        reports_df = import_case_files(spark, data, output)
    assert sorted(
        to_tuples(
            reports_df.select(
                "record_id", "file_id", *KEY_HEADER.split(","), *ARRAY_COLUMNS
            )
        )
    ) == [
        (1, 5, 2019, 47, None, ["size"], [10.0], [], []),
        (2, 9, 2020, 4, None, [], [], ["note"], ['a\r\n\n"b"']),
        (3, 9, 2021, 4, 1.0, ["outbreak"], [0.0], ["", "note"], ["\\", "7"]),
    ]
    extra_dtypes = spark.read.parquet(f"{output}/imported_reports").dtypes[12:]
    assert extra_dtypes == [
        ("further_", "string"),
        ("note", "string"),
        ("further_outbreak", "double"),
        ("size", "double"),
    ]
    assert dict(
        to_tuples(spark.read.parquet(f"{output}/refused_case_files").drop("file_name"))
    ) == {
        1: "no_readable_header",
        2: "missing_columns: dim_time, dim_geo_code_m49",
        3: "broken_quoting",
        4: "broken_quoting",
    }
    expected_quarantined = [
        (5, 0, "2020.5,4,1,large", "bad_number"),
        (5, 1, "2020,4,1,5,6", "malformed"),
    ]
    assert_same_rows(
        spark.read.parquet(f"{output}/refused_case_records"), expected_quarantined
    )


def test_header_lookup_runs_per_chunk_not_per_record(spark):
    # Synthetic files; the second deliberately omits two required columns.
    files = [
        (1, f"Ward,{KEY_HEADER},nets,WARD\na,2020,4,1,NA,b\nc,2021,4,2,7\n"),
        (2, "dim_time\n2020\n"),
    ]
    records_df = parse_records(
        spark.createDataFrame(files, "file_id bigint, csv_text string"), 2
    )
    per_record_plan, _ = get_physical_plan(records_df).split("Generate", 1)
    assert (
        "array_position" not in per_record_plan and "array_join" not in per_record_plan
    )
    assert to_tuples(
        records_df.orderBy("file_id", "row_no").select("further", "file_problem")
    ) == [
        ([("ward", "a"), ("nets", None)], None),
        ([("ward", "c"), ("nets", "7")], None),
        ([], "missing_columns: dim_geo_code_m49, rate_per_1000_nl"),
    ]


def test_directory_import_preserves_order_and_writes_input_table(spark, tmp_path, data):
    header = "DIM_TIME,DIM_GEO_CODE_M49,RATE_PER_1000_NL,GEO.NAME,Upper Bound\n"
    (tmp_path / "cases").mkdir()
    (tmp_path / "cases" / "a.csv").write_text(header + '1899,004,NA,"A, b",N/A\n')
    (tmp_path / "cases" / "b.csv").write_text(
        header + "".join(f"{1900 + n},8,1.5,7,{n}\n" for n in range(2_500))
    )
    import_case_files(spark, data, source=str(tmp_path / "cases"), as_input=True)
    reports_df = spark.read.parquet(f"{data}/incidence_reports.parquet")
    assert reports_df.columns == [
        *schemas.REPORTS.schema.names,
        "geo.name",
        "upper bound",
    ]
    assert sorted(to_tuples(reports_df.drop(*schemas.CASE_LINE.names[3:]))) == [
        (1, 1899, 4, None, "A, b", None),
        *((n + 2, 1900 + n, 8, 1.5, "7", float(n)) for n in range(2_500)),
    ]


def test_missing_input_raises_and_empty_input_returns_no_reports(spark, data):
    for source in (None, f"{data}/absent"):
        with pytest.raises(MissingInputError, match="not found"):
            import_case_files(spark, data, source=source)
    write_table(data, schemas.CASE_FILES, [])
    assert import_case_files(spark, data).isEmpty()
    with pytest.raises(MissingInputError, match="grid_files"):
        retrain_from_raw_files(spark, data)
