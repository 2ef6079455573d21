"""Test table updates: incremental batches, out-of-order data, idempotency and crash recovery."""

import shutil
from datetime import date, datetime

import pytest

from epitherm.plans import climate_sql, grid_sql, updates_sql
from epitherm.plans.climate import build_climate_features
from epitherm.plans.grid import backfill_archive_years
from epitherm.plans.updates import (
    refresh_climate_features,
    upsert_grid_deliveries,
    upsert_incidence_corrections,
)
from epitherm.sources import schemas
from epitherm.sources.workspace import Workspace
from tests.support import (
    SimulatedCrash,
    assert_matches_sql,
    assert_same_rows,
    copy_tables,
    list_data_files,
    read_rows,
    run_sql,
    write_table,
)

CLIMATE_INPUTS = (schemas.GRID, schemas.REPORTS, schemas.ISO_CODES, schemas.CENTROIDS)
ISSUED_AT = datetime(2024, 1, 1)


@pytest.mark.parametrize(
    ("job", "base", "feed", "statement"),
    [
        (
            upsert_grid_deliveries,
            schemas.GRID,
            schemas.DELIVERIES,
            updates_sql.UPDATED_GRID,
        ),
        (
            upsert_incidence_corrections,
            schemas.REPORTS,
            schemas.CORRECTIONS,
            updates_sql.CORRECTED_REPORTS,
        ),
    ],
    ids=["grid", "reports"],
)
def test_upsert_handles_out_of_order_and_replayed_batches(
    spark, awkward_data, data, output, job, base, feed, statement
):
    copy_tables(awkward_data, data, base)
    rows = sorted(
        read_rows(awkward_data, feed), key=lambda row: row["issued_at"], reverse=True
    )
    for batch in (rows[:80], [], rows[80:], rows):
        write_table(data, feed, batch)
        result_df = job(spark, data, output)
        if len(batch) > 80:
            assert_matches_sql(result_df, awkward_data, statement)
    assert not list_data_files(f"{output}/staging")


def test_correction_appends_one_row_and_compaction_preserves_results(
    spark, awkward_data, data, output
):
    copy_tables(awkward_data, data, schemas.REPORTS, schemas.CORRECTIONS)
    record_id = upsert_incidence_corrections(spark, data, output).first().record_id
    files_before = list_data_files(output)
    withdrawal = {
        "correction_id": -1,
        "issued_at": datetime(2030, 1, 1),
        "record_id": record_id,
        "withdrawn": True,
    }
    write_table(data, schemas.CORRECTIONS, [withdrawal], part=1)
    assert_matches_sql(
        upsert_incidence_corrections(spark, data, output),
        data,
        updates_sql.CORRECTED_REPORTS,
    )
    assert (
        files_before < list_data_files(output)
        and spark.read.parquet(*list_data_files(output) - files_before).count() == 1
    )

    expected = run_sql(data, updates_sql.CORRECTED_REPORTS)
    assert_same_rows(
        upsert_incidence_corrections(spark, data, output, compact=True), expected
    )
    write_table(
        data,
        schemas.CORRECTIONS,
        [{"correction_id": -2, "issued_at": ISSUED_AT, "record_id": record_id}],
        part=1,
    )
    assert_same_rows(upsert_incidence_corrections(spark, data, output), expected)


def test_invalid_deliveries_are_quarantined_once(spark, awkward_data, output):
    for _ in range(2):
        upsert_grid_deliveries(spark, awkward_data, output)
    invalid_sql = """SELECT DISTINCT delivery_id FROM grid_deliveries
                  WHERE valid_time IS NULL OR isnan(latitude + longitude) IS NOT FALSE"""
    quarantined_df = spark.read.parquet(f"{output}/quarantined_deliveries")
    assert_same_rows(
        quarantined_df.select("delivery_id"), run_sql(awkward_data, invalid_sql)
    )


def test_rerun_restores_partition_lost_in_crash(
    spark, awkward_data, output, monkeypatch
):
    upsert_grid_deliveries(spark, awkward_data, output)

    def crash_during_overwrite(_workspace, table, *_):
        if table == schemas.STORED_GRID:
            shutil.rmtree(f"{output}/stored_grid/year=2011")
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Workspace, "replace_partitions", crash_during_overwrite)
        upsert_grid_deliveries(spark, awkward_data, output)
    assert_matches_sql(
        upsert_grid_deliveries(spark, awkward_data, output),
        awkward_data,
        updates_sql.UPDATED_GRID,
    )


def assert_tables_match_full_build(spark, data, output):
    workspace = Workspace(spark, output)
    for df, statement in [
        (
            workspace.read(schemas.DOMAIN_MONTHLY).drop("year"),
            grid_sql.DOMAIN_MONTHLY_SERIES,
        ),
        (workspace.read(schemas.DOMAIN_YEARLY), grid_sql.DOMAIN_YEARLY_FEATURES),
        (
            workspace.read(schemas.GRIDDED_YEARLY).drop("archive_count"),
            grid_sql.CELL_MEANS_WITH_COUNTS,
        ),
        (workspace.read(schemas.CLIMATE_FEATURES), climate_sql.CLIMATE_FEATURES),
    ]:
        rewritten_sql = statement.replace("climate_grid", "updated")
        assert_matches_sql(
            df,
            data,
            f"WITH updated AS MATERIALIZED ({updates_sql.UPDATED_GRID}) {rewritten_sql}",
        )


@pytest.fixture
def built(spark, awkward_data, data, output):
    copy_tables(awkward_data, data, *CLIMATE_INPUTS)
    build_climate_features(spark, data, output)


@pytest.mark.usefixtures("built")
@pytest.mark.parametrize(
    "latitude", [1.0, -1.9], ids=["known cell", "new cell far from places"]
)
def test_refresh_rewrites_only_affected_partitions(spark, data, output, latitude):
    write_table(data, schemas.DELIVERIES, [])
    refresh_climate_features(spark, data, output)
    files_before = list_data_files(output)
    write_table(
        data,
        schemas.DELIVERIES,
        [(1, ISSUED_AT, date(2011, 5, 1), latitude, 0.5, 320.0)],
    )
    refresh_climate_features(spark, data, output)
    rewritten_files = {
        path for path in files_before ^ list_data_files(output) if "year=" in path
    }
    assert rewritten_files and all("year=2011" in path for path in rewritten_files)
    assert_tables_match_full_build(spark, data, output)


@pytest.mark.usefixtures("built")
def test_refresh_clears_year_when_all_readings_become_null(spark, data, output):
    cells = [
        row for row in read_rows(data, schemas.GRID) if row["valid_time"].year == 2015
    ]
    null_deliveries = [
        {**row, "delivery_id": n, "issued_at": ISSUED_AT, "t2m": None}
        for n, row in enumerate(cells)
    ]
    write_table(data, schemas.DELIVERIES, null_deliveries)
    refresh_climate_features(spark, data, output)
    assert_tables_match_full_build(spark, data, output)


@pytest.mark.usefixtures("built")
def test_refresh_recovers_from_crash_and_is_idempotent(
    spark, awkward_data, data, output, monkeypatch
):
    copy_tables(awkward_data, data, schemas.DELIVERIES)

    def crash_during_overwrite(workspace, table, *_):
        shutil.rmtree(f"{workspace.path(table.name)}/year=2011")
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Workspace, "replace_partitions", crash_during_overwrite)
        refresh_climate_features(spark, data, output)
    for _ in range(2):
        refresh_climate_features(spark, data, output)
        assert_tables_match_full_build(spark, data, output)


@pytest.mark.usefixtures("built")
def test_refresh_after_backfill_preserves_archive_readings(spark, data, output):
    write_table(
        data,
        schemas.ARCHIVE,
        [(1, date(1990, 1, 1), [1.0], [0.5, 1.5], [[280.0, 290.0]])],
    )
    backfill_archive_years(spark, data, output)
    write_table(
        data, schemas.DELIVERIES, [(1, ISSUED_AT, date(1990, 2, 1), 1.0, 0.5, 284.0)]
    )
    refresh_climate_features(spark, data, output)
    expected = [
        (1990, 1.0, 0.5, 2, 1, 282 - 273.15),
        (1990, 1.0, 1.5, 1, 1, 290 - 273.15),
    ]
    assert_same_rows(
        Workspace(spark, output).read(schemas.GRIDDED_YEARLY).filter("year = 1990"),
        expected,
    )


def test_refresh_runs_full_build_on_empty_workspace(spark, awkward_data, output):
    refreshed_df = refresh_climate_features(spark, awkward_data, output)
    assert_matches_sql(
        refreshed_df, awkward_data, updates_sql.REFRESHED_CLIMATE_FEATURES
    )
