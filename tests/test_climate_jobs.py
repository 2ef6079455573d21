"""Test the outputs, output reuse and input validation of the extraction and merge jobs."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from epitherm.columns import CLIMATE_COLUMNS, LOCAL_MEAN, RATE
from epitherm.errors import MissingColumnsError, MissingInputError, UnusableDataError
from epitherm.plans import climate_sql, grid_sql, places_sql, training_table_sql
from epitherm.plans.climate import build_climate_features
from epitherm.plans.exploration import explore_training_table
from epitherm.plans.grid import (
    backfill_archive_years,
    domain_monthly_series,
    gridded_yearly_means,
)
from epitherm.plans.places import build_place_reference, district_yearly_features
from epitherm.plans.preparation import (
    assemble_feature_vectors,
    fit_numeric_preprocessing,
    one_hot_region,
)
from epitherm.plans.training_table import prepare_training_table
from epitherm.sources import schemas
from epitherm.sources.workspace import Workspace
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    copy_tables,
    list_data_files,
    get_physical_plan,
    read_json,
    to_tuples,
    write_table,
)

PLACE_LOOKUP_TABLES = (schemas.ISO_CODES, schemas.CENTROIDS)


def test_place_reference_is_reused_only_when_complete(
    spark, awkward_data, small_data, data, output
):
    initial_rows = to_tuples(build_place_reference(spark, awkward_data, output))
    assert_same_rows(build_place_reference(spark, data, output), initial_rows)

    Path(output, "place_reference", "_SUCCESS").unlink()
    assert_matches_sql(
        build_place_reference(spark, small_data, output),
        small_data,
        places_sql.PLACE_REFERENCE,
    )


def test_rebuild_overwrites_all_tables_without_stale_partitions(
    spark, awkward_data, data, output
):
    build_climate_features(spark, awkward_data, output)
    copy_tables(awkward_data, data, *PLACE_LOOKUP_TABLES)
    write_table(
        data,
        schemas.GRID,
        [(date(2030, month, 1), 80.0, 80.0, 270.0 + month) for month in (1, 2)],
    )
    write_table(
        data,
        schemas.REPORTS,
        [{"record_id": 1, "dim_time": 2030, "dim_geo_code_m49": 4}],
    )

    features_df = build_climate_features(spark, data, output)
    workspace = Workspace(spark, output)
    assert_matches_sql(features_df, data, climate_sql.CLIMATE_FEATURES)
    assert features_df.first()[LOCAL_MEAN] is None
    assert_matches_sql(
        workspace.read(schemas.DOMAIN_MONTHLY).drop("year"),
        data,
        grid_sql.DOMAIN_MONTHLY_SERIES,
    )
    assert_matches_sql(
        workspace.read(schemas.DOMAIN_YEARLY), data, grid_sql.DOMAIN_YEARLY_FEATURES
    )
    assert_matches_sql(
        workspace.read(schemas.GRIDDED_YEARLY).drop("archive_count"),
        data,
        grid_sql.CELL_MEANS_WITH_COUNTS,
    )
    assert {path.name for path in Path(output).rglob("year=*")} == {"year=2030"}


@pytest.mark.parametrize(
    ("present", "absent"),
    [(schemas.GRID, schemas.REPORTS), (schemas.REPORTS, schemas.GRID)],
)
def test_extraction_reports_missing_input_before_writing(
    spark, awkward_data, data, output, present, absent
):
    copy_tables(awkward_data, data, present, *PLACE_LOOKUP_TABLES)
    with pytest.raises(MissingInputError, match=absent.name):
        build_climate_features(spark, data, output)
    assert not Path(output).exists()


def test_training_table_reuses_saved_features_without_shuffling_reports(
    spark, awkward_data, data, output
):
    build_climate_features(spark, awkward_data, output)
    copy_tables(awkward_data, data, schemas.REPORTS)
    training_df = prepare_training_table(spark, data, output)
    assert "Exchange hashpartitioning" not in get_physical_plan(training_df)
    assert_matches_sql(training_df, awkward_data, training_table_sql.TRAINING_TABLE)


def test_training_table_builds_without_climate_features(spark, data, output, caplog):
    write_table(
        data,
        schemas.REPORTS,
        [{"record_id": n, RATE: rate} for n, rate in enumerate([10.0, 10.5, None])],
    )
    training_df = prepare_training_table(spark, data, output, threshold=10)
    assert training_df.columns == [*schemas.REPORTS.schema.names, "outbreak"]
    assert "without climate columns" in caplog.text
    assert_same_rows(
        training_df.select("record_id", "outbreak"), [(0, 0), (1, 1), (2, 0)]
    )


def test_rejects_feature_table_with_duplicate_keys(spark, awkward_data, output):
    features_df = spark.createDataFrame(
        [(2010, None, *[1.0] * 5)] * 2, schemas.CLIMATE_FEATURES.schema
    )
    Workspace(spark, output).write(schemas.CLIMATE_FEATURES, features_df)
    with pytest.raises(UnusableDataError, match="more than once.*2010"):
        prepare_training_table(spark, awkward_data, output)


def test_rejects_reports_missing_rate_column(spark, data, output):
    schema_without_rate = StructType(
        [field for field in schemas.REPORTS.schema if field.name != RATE]
    )
    write_table(
        data, replace(schemas.REPORTS, schema=schema_without_rate), [{"record_id": 1}]
    )
    with pytest.raises(MissingColumnsError, match=RATE):
        prepare_training_table(spark, data, output)


def test_semi_join_prunes_unused_cells_for_few_districts(spark, awkward_data, data):
    copy_tables(awkward_data, data, schemas.GRID)
    write_table(
        data,
        schemas.DISTRICTS,
        [(1, 4, 0.5, 0.25, "a"), (2, 4, 0.6, 0.3, "b"), (3, None, -2.0, -10.0, "c")],
    )
    features_df = district_yearly_features(spark, data)
    assert "LeftSemi" in get_physical_plan(features_df)
    assert_matches_sql(features_df, data, places_sql.DISTRICT_YEARLY_FEATURES)


def test_backfill_is_idempotent_and_rewrites_only_archive_years(
    spark, awkward_data, output
):
    gridded_yearly_means(spark, awkward_data, output)
    non_archive_files = list_data_files(f"{output}/gridded_yearly/year=2011")
    for _ in range(2):
        means_df = backfill_archive_years(spark, awkward_data, output)
        assert_matches_sql(means_df, awkward_data, grid_sql.BACKFILLED_CELL_MEANS)
    assert non_archive_files and non_archive_files == list_data_files(
        f"{output}/gridded_yearly/year=2011"
    )


def test_monthly_series_reads_only_time_and_temperature(spark, small_data, settings):
    settings("spark.sql.maxMetadataStringLength", "1000")
    assert "ReadSchema: struct<valid_time:date,t2m:float>" in get_physical_plan(
        domain_monthly_series(spark, small_data)
    )


def test_exploration_writes_report(spark, awkward_data, output):
    explore_training_table(spark, awkward_data, output)
    report = read_json(output, "reports/exploration.json")
    assert (
        report["row_count"]
        == sum(label["row_count"] for label in report["labels"])
        == 405
    )
    assert report["non_numeric_columns"] == ["region"]
    assert len(report["correlations"]) == 10 * 10


def test_preprocessing_is_saved_with_sources_and_dropped_features(
    spark, awkward_data, output
):
    fit_numeric_preprocessing(spark, awkward_data, output)
    assert read_json(output, "reports/numeric_preprocessing.json") == {
        "dropped_features": ["humidity_pct"]
    }

    build_climate_features(spark, awkward_data, output)
    vector = assemble_feature_vectors(spark, awkward_data, output).first().features
    source_columns = read_json(output, "preprocessing/vectors.json")["element_sources"]
    assert len(source_columns) == len(vector)
    assert source_columns[7:] == [*CLIMATE_COLUMNS, *["region"] * 13]


def test_one_hot_encoding_rejects_too_many_categories(spark, awkward_data):
    assert (
        len(one_hot_region(spark, awkward_data, max_categories=13).first().indicators)
        == 13
    )
    with pytest.raises(UnusableDataError, match="region has more than 12 categories"):
        one_hot_region(spark, awkward_data, max_categories=12)
