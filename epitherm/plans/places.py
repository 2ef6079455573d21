"""Jobs that build the place reference table and map places to grid cells."""

from pyspark.sql import DataFrame, SparkSession

from epitherm.columns import CELL_KEYS
from epitherm.functions.values import create_local_df
from epitherm.operators.nearest import GridAxes
from epitherm.operators.places import (
    compute_district_yearly_statistics,
    extract_local_series,
    compute_local_yearly_means,
    filter_reported_places,
    build_place_table,
)
from epitherm.session import run_concurrently
from epitherm.sources.inputs import Inputs
from epitherm.sources.schemas import (
    CENTROIDS,
    DISTRICTS,
    GRID,
    ISO_CODES,
    PLACES,
    REPORTS,
)
from epitherm.sources.workspace import Workspace

__all__ = [
    "build_place_reference",
    "reported_places",
    "local_monthly_series",
    "local_yearly_temperature",
    "district_nearest_cell",
    "district_yearly_features",
]


def build_places_from_lists(inputs: Inputs) -> DataFrame:
    """Build the place reference table from the country code and centroid tables."""
    return build_place_table(inputs.read(ISO_CODES), inputs.read(CENTROIDS))


def collect_places_and_axes(inputs: Inputs) -> tuple[DataFrame, GridAxes]:
    """Concurrently collect the places (at most 1,000) and grid axes to the driver, keeping downstream plans small."""
    spark = inputs.spark
    places = build_places_from_lists(inputs)
    grid = inputs.read(GRID)
    rows, axes = run_concurrently(spark, places.collect, lambda: GridAxes.of_grid(grid))
    return create_local_df(spark, rows, places.schema), axes


def load_or_build_places(inputs: Inputs, workspace: Workspace) -> DataFrame:
    """Load the place reference table, or build and write it from the inputs if no complete table exists."""
    return (
        workspace.read(PLACES)
        if workspace.has(PLACES)
        else workspace.write(PLACES, build_places_from_lists(inputs))
    )


def build_place_reference(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and write the reference table of places and their centroids, or reuse the existing table."""
    return load_or_build_places(Inputs(spark, data_dir), Workspace(spark, output_dir))


def reported_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the known places that have reports, and flag whether each is inside the grid."""
    inputs = Inputs(spark, data_dir)
    places, axes = collect_places_and_axes(inputs)
    return filter_reported_places(places, inputs.read(REPORTS)).withColumn(
        "inside_grid", axes.covers()
    )


def local_monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest cell's monthly temperatures for each place inside the grid."""
    inputs = Inputs(spark, data_dir)
    return extract_local_series(inputs.read(GRID), *collect_places_and_axes(inputs))


def local_yearly_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest cell's yearly mean temperatures for each reported place inside the grid."""
    inputs = Inputs(spark, data_dir)
    places, axes = collect_places_and_axes(inputs)
    return filter_reported_places(
        compute_local_yearly_means(inputs.read(GRID), places, axes),
        inputs.read(REPORTS),
    )


def district_nearest_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each district to its nearest grid cell. Districts outside the grid get null cell coordinates."""
    inputs = Inputs(spark, data_dir)
    district_cells = GridAxes.of_grid(inputs.read(GRID)).locate(inputs.read(DISTRICTS))
    return district_cells.select("district_id", "inside_grid", *CELL_KEYS)


def district_yearly_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest cell's yearly temperature statistics for each district inside the grid."""
    inputs = Inputs(spark, data_dir)
    grid = inputs.read(GRID)
    districts = inputs.read(DISTRICTS)
    district_count, axes = run_concurrently(
        spark, districts.count, lambda: GridAxes.of_grid(grid)
    )
    return compute_district_yearly_statistics(grid, districts, district_count, axes)
