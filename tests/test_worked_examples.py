"""Test jobs on small synthetic datasets against hand-computed results."""

import math
from datetime import date

import pytest

from epitherm.columns import DOMAIN_MEAN, LOCAL_MEAN, RATE
from epitherm.plans import (
    exploration,
    grid,
    outbreaks,
    places,
    preparation,
    training_table,
)
from epitherm.sources import schemas
from tests.support import NAN, assert_same_rows, to_tuples, write_table

JAN_2010 = date(2010, 1, 1)
FEB_2010 = date(2010, 2, 1)
JAN_2011 = date(2011, 1, 1)
JAN_2012 = date(2012, 1, 1)

# Temperature in Kelvin by cell and month. The north-west cell has only a null reading; the north-east cell has no row.
READINGS = {
    (0.0, 0.0): {JAN_2010: 290.0, FEB_2010: 294.0, JAN_2011: 296.0, JAN_2012: None},
    (0.0, 10.0): {JAN_2010: 300.0, FEB_2010: NAN, JAN_2011: 304.0},
    (10.0, 0.0): {JAN_2010: None},
}

# M49 code, name and centroid. "Tie" is equidistant from two grid longitudes, and "Quiet" has no reports.
PLACES = [
    (1, "Near", 1.0, 1.0),
    (2, "Tie", 0.0, 5.0),
    (3, "Far", 0.0, 351.0),
    (4, "Lost", None, 1.0),
    (5, "Quiet", 10.0, 0.0),
]

# Year, M49 code, rate and rainfall. The non-missing rainfall values (1, 2, 4, 9) have a median of 3.
REPORTS = [
    (2010, 1, 60.0, 1.0),
    (2010, 1, 50.0, 2.0),
    (2010, 2, 70.0, 4.0),
    (2010, 2, 80.0, 9.0),
    (2011, 1, 90.0, NAN),
    (2011, 2, 55.0, None),
    (2012, 1, NAN, None),
    (2013, 1, None, None),
    (2010, 3, 10.0, None),
    (2010, 4, 30.0, None),
    (2010, 9, 120.0, None),
    (None, 1, 5.0, None),
]


def celsius(kelvin: float) -> float:
    return kelvin - 273.15


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("worked"))
    write_table(
        folder,
        schemas.GRID,
        [(day, *cell, t2m) for cell in READINGS for day, t2m in READINGS[cell].items()],
    )
    write_table(
        folder,
        schemas.ISO_CODES,
        [(code, name, name[:2], f"{code:03d}") for code, name, *_ in PLACES],
    )
    write_table(
        folder,
        schemas.CENTROIDS,
        [(code, name[:2], *centroid) for code, name, *centroid in PLACES],
    )
    columns = [
        "record_id",
        "dim_time",
        "dim_geo_code_m49",
        RATE,
        "rainfall_mm",
        "altitude_m",
        "region",
    ]
    regions = ["b", "a", "b", "a", "NA", "", *[None] * 6]
    write_table(
        folder,
        schemas.REPORTS,
        [dict(zip(columns, (n, *REPORTS[n], 7.0, regions[n]))) for n in range(12)][
            ::-1
        ],
    )
    duplicate_request = {
        "request_id": 1,
        "rainfall_mm": 10.0,
        "region": "A",
        "field_alert": True,
    }
    other_requests = [
        {"request_id": 2, "rainfall_mm": 2.0, "region": "a"},
        {"request_id": 3, "rainfall_mm": NAN},
    ]
    write_table(
        folder,
        schemas.REQUESTS,
        [duplicate_request, duplicate_request, *other_requests],
    )
    return lambda job: job(spark, folder)


def test_yearly_features_weight_months_equally(run):
    expected = [
        (2010, celsius(294.5), math.sqrt(0.5), celsius(294), celsius(295)),
        (2011, celsius(300), None, celsius(300), celsius(300)),
        (2012, None, None, None, None),
    ]
    assert_same_rows(run(grid.domain_yearly_features), expected)


def test_yearly_features_match_published_values(spark, data):
    # Published monthly domain means for 2000 in Kelvin, checked against the yearly statistics published with them.
    first_half = [298.34464, 298.6794, 299.36884, 299.425, 298.92285, 297.70544]
    second_half = [296.78702, 296.69492, 297.05682, 297.44083, 297.74368, 297.68704]
    monthly_means = enumerate([*first_half, *second_half], 1)
    write_table(
        data,
        schemas.GRID,
        [(date(2000, month, 1), 0.0, 0.0, kelvin) for month, kelvin in monthly_means],
    )
    (actual,) = to_tuples(grid.domain_yearly_features(spark, data))
    assert actual == pytest.approx(
        (2000, 24.838045, 0.9516419, 23.544922, 26.274994), abs=1e-5
    )


def test_extent_and_completeness(run):
    assert_same_rows(
        run(grid.grid_extent), [(0.0, 10.0, 0.0, 10.0, JAN_2010, JAN_2012, 2, 2, 4)]
    )
    expected = [
        (JAN_2010, 4, 2, 0.5, 0),
        (FEB_2010, 4, 1, 0.25, 1),
        (JAN_2011, 4, 2, 0.5, 0),
        (JAN_2012, 4, 0, 0.0, 2),
    ]
    assert_same_rows(run(grid.grid_completeness), expected)


def test_anomalies_are_relative_to_cell_monthly_climatology(run):
    expected = [
        (JAN_2010, 0.0, 0.0, celsius(293), -3.0),
        (JAN_2011, 0.0, 0.0, celsius(293), 3.0),
        (FEB_2010, 0.0, 0.0, celsius(294), 0.0),
        (JAN_2010, 0.0, 10.0, celsius(302), -2.0),
        (JAN_2011, 0.0, 10.0, celsius(302), 2.0),
    ]
    assert_same_rows(run(grid.cell_temperature_anomalies), expected)


def test_warming_trend_uses_complete_years_only(spark, data):
    years = [
        (0.0, 2010, 12, 290.0),
        (0.0, 2012, 12, 291.0),
        (0.0, 2013, 11, 350.0),
        (1.0, 2010, 12, 280.0),
    ]
    rows = [
        (date(year, n + 1, 1), lat, 0.0, kelvin)
        for lat, year, months, kelvin in years
        for n in range(months)
    ]
    write_table(data, schemas.GRID, [*rows, (JAN_2010, 2.0, 0.0, 300.0)])
    expected = [
        (0.0, 0.0, 2, celsius(290.5), 5.0),
        (1.0, 0.0, 1, celsius(280), None),
        (2.0, 0.0, 0, None, None),
    ]
    assert_same_rows(grid.cell_warming_trend(spark, data), expected)


def test_tile_flattens_to_one_row_per_coordinate_pair(spark, data):
    write_table(
        data,
        schemas.ARCHIVE,
        [(7, JAN_2010, [2.0, 1.0], [5.0, 6.0], [[280.0, NAN, 999.0], [281.0]])],
    )
    cells = [(2.0, 5.0, 280.0), (2.0, 6.0, None), (1.0, 5.0, 281.0), (1.0, 6.0, None)]
    assert_same_rows(
        grid.flatten_grid_archive(spark, data), [(7, JAN_2010, *cell) for cell in cells]
    )


def test_places_map_to_nearest_grid_cells(run):
    reported = [
        (code, *centroid, name, code <= 2) for code, name, *centroid in PLACES[:4]
    ]
    assert_same_rows(run(places.reported_places), reported)
    monthly = [
        (1, JAN_2010, 0.0, 0.0, celsius(290)),
        (1, FEB_2010, 0.0, 0.0, celsius(294)),
        (1, JAN_2011, 0.0, 0.0, celsius(296)),
        (1, JAN_2012, 0.0, 0.0, None),
        (2, JAN_2010, 0.0, 10.0, celsius(300)),
        (2, FEB_2010, 0.0, 10.0, None),
        (2, JAN_2011, 0.0, 10.0, celsius(304)),
        (5, JAN_2010, 10.0, 0.0, None),
    ]
    assert_same_rows(run(places.local_monthly_series), monthly)
    near_rows = [(2010, 1, celsius(292)), (2011, 1, celsius(296)), (2012, 1, None)]
    assert_same_rows(
        run(places.local_yearly_temperature),
        [*near_rows, (2010, 2, celsius(300)), (2011, 2, celsius(304))],
    )


def test_preview_returns_lowest_record_ids_with_climate_features(run):
    kelvins = [(294.5, 292), (294.5, 292), (294.5, 300), (294.5, 300), (300, 296)]
    expected = [
        (record_id, *map(celsius, pair)) for record_id, pair in enumerate(kelvins)
    ]
    assert_same_rows(
        run(training_table.first_reports_preview).select(
            "record_id", DOMAIN_MEAN, LOCAL_MEAN
        ),
        expected,
    )


def test_profile_label_distribution_and_feature_roles(run):
    profile = {
        row[0]: row[1:] for row in to_tuples(run(exploration.training_table_profile))
    }
    assert len(profile) == 17
    assert profile[RATE] == (4, "double", True, 12, 10)
    assert profile["region"] == (11, "string", False, 12, 6)
    assert profile[LOCAL_MEAN] == (16, "double", True, 12, 6)
    assert_same_rows(
        run(exploration.outbreak_label_distribution), [(0, 6, 0.5), (1, 6, 0.5)]
    )

    roles = {
        row[0]: row[1:] for row in to_tuples(run(exploration.detect_feature_roles))
    }
    assert "request_id" not in roles
    assert (roles["rainfall_mm"], roles["altitude_m"]) == (
        ("numeric", 2, 1),
        ("numeric", 0, 0),
    )
    assert (roles["region"], roles["field_alert"]) == (
        ("categorical", 2, 2),
        ("categorical", 1, 1),
    )


def test_input_shift_deduplicates_requests(run):
    expected = [
        ("rainfall_mm", 8 / 12, 1 / 3, 4.0, 6.0, math.sqrt(38 / 4), 4.0, 1),
        ("altitude_m", 0.0, 1.0, 7.0, None, 0.0, None, 0),
    ]
    assert_same_rows(
        run(exploration.scoring_input_shift).filter(
            "feature IN ('rainfall_mm', 'altitude_m')"
        ),
        expected,
    )


def test_missing_values_are_imputed_before_scaling(run):
    columns = ["rainfall_mm", "altitude_m", "humidity_pct"]
    imputed_df = run(preparation.impute_missing_features).select(
        "request_id", *columns, "region"
    )
    assert_same_rows(
        imputed_df,
        [(1, 10.0, 7.0, None, "A"), (2, 2.0, 7.0, None, "a"), (3, 3.0, 7.0, None, "a")],
    )

    # After imputation, the 12 rainfall values sum to 40 and their squares sum to 174.
    mean = 40 / 12
    stddev = math.sqrt(174 / 12 - (40 / 12) ** 2)
    expected = [
        (n, (rainfall - mean) / stddev, 0.0, None)
        for n, rainfall in enumerate([1, 2, 4, 9, *[3] * 8])
    ]
    assert_same_rows(
        run(preparation.standardize_features).select("record_id", *columns), expected
    )


def test_outbreaks_by_year_and_place(run):
    yearly = [
        (2010, 7, 4, 4 / 7, 60.0, celsius(294.5)),
        (2011, 2, 2, 1.0, 72.5, celsius(300)),
        (2012, 1, 0, 0.0, None, None),
        (2013, 1, 0, 0.0, None, None),
        (None, 1, 0, 0.0, 5.0, None),
    ]
    assert_same_rows(run(outbreaks.yearly_outbreaks_with_climate), yearly)
    summary = [
        (2010, 1, "Near", 2, 1, 55.0, 60.0, celsius(292)),
        (2011, 1, "Near", 1, 1, 90.0, 90.0, celsius(296)),
        (2012, 1, "Near", 1, 0, None, None, None),
        (2013, 1, "Near", 1, 0, None, None, None),
        (None, 1, "Near", 1, 0, 5.0, 5.0, None),
        (2010, 9, None, 1, 1, 120.0, 120.0, None),
    ]
    assert_same_rows(
        run(outbreaks.place_year_outbreak_summary).filter("m49 IN (1, 9)"), summary
    )
    top_of_2010 = [
        (2010, 1, 2, "Tie", 2, 2),
        (2010, 2, 1, "Near", 2, 1),
        (2010, 3, 9, None, 1, 1),
    ]
    top_of_2011 = [(2011, 1, 1, "Near", 1, 1), (2011, 2, 2, "Tie", 1, 1)]
    assert_same_rows(run(outbreaks.top_outbreak_places), [*top_of_2010, *top_of_2011])


def test_coverage_audit_assigns_first_matching_reason(run):
    near_rows = [
        (1, "covered", 3, 2),
        (1, "no_reading", 1, 1),
        (1, "year_not_in_grid", 1, 1),
        (1, "no_key", 1, 0),
    ]
    other_rows = [
        (2, "covered", 3, 2),
        (3, "outside_grid", 1, 1),
        (4, "no_coordinates", 1, 1),
        (9, "unknown_place", 1, 1),
    ]
    assert_same_rows(run(outbreaks.climate_coverage_audit), [*near_rows, *other_rows])


def test_outbreaks_by_local_temperature(run):
    bands = [
        (18, 2, 1, 1, 0.5, 55.0),
        (22, 1, 1, 1, 1.0, 90.0),
        (26, 2, 1, 2, 1.0, 75.0),
        (30, 1, 1, 1, 1.0, 55.0),
        (None, 6, 4, 1, 1 / 6, 165 / 4),
    ]
    assert_same_rows(run(outbreaks.outbreaks_by_temperature_band), bands)
    correlations = [(1, 2, 1.0), (2, 2, -1.0), (3, 0, None), (4, 0, None), (9, 0, None)]
    assert_same_rows(run(outbreaks.place_temperature_correlation), correlations)
