"""Feature extraction job that aggregates the grid into the tables used for training and analysis."""

from pyspark.sql import DataFrame, SparkSession

from epitherm.operators.features import Climate
from epitherm.operators.grid import (
    grid_year,
    compute_monthly_series,
    compute_yearly_features,
)
from epitherm.operators.nearest import GridAxes, distinct_axis_values
from epitherm.operators.places import local_means_from_cells
from epitherm.plans.grid import build_gridded_yearly
from epitherm.plans.places import collect_places_and_axes, load_or_build_places
from epitherm.session import run_concurrently
from epitherm.sources.inputs import Inputs
from epitherm.sources.schemas import (
    CLIMATE_FEATURES,
    DOMAIN_MONTHLY,
    DOMAIN_YEARLY,
    GRID,
    GRID_AXES,
    GRIDDED_YEARLY,
    REPORTS,
)
from epitherm.sources.workspace import Workspace

__all__ = ["build_climate_features"]

CLIMATE_TABLES = (
    DOMAIN_MONTHLY,
    DOMAIN_YEARLY,
    GRIDDED_YEARLY,
    CLIMATE_FEATURES,
    GRID_AXES,
)


def compute_climate(inputs: Inputs) -> Climate:
    """Compute domain and local temperatures directly from the inputs, for jobs that use them only once."""
    return Climate.of_grid(inputs.read(GRID), *collect_places_and_axes(inputs))


def build_domain_monthly(grid_df: DataFrame) -> DataFrame:
    """Build the monthly domain table."""
    return compute_monthly_series(grid_df).select("*", grid_year())


def write_climate_tables(
    inputs: Inputs, workspace: Workspace, grid_df: DataFrame, reports: DataFrame
) -> DataFrame:
    """Overwrite all climate tables and return the features by year and place.

    The readings are scanned twice, to aggregate by time and by cell. The yearly and local features are
    derived from those two written tables. The axes are persisted so that a refresh need not scan for them.
    """

    def write_domain_tables() -> DataFrame:
        return workspace.write(
            DOMAIN_YEARLY,
            compute_yearly_features(
                workspace.write(DOMAIN_MONTHLY, build_domain_monthly(grid_df))
            ),
        )

    domain_df, cell_means_df, places, axes = run_concurrently(
        inputs.spark,
        write_domain_tables,
        lambda: workspace.write(GRIDDED_YEARLY, build_gridded_yearly(grid_df)),
        lambda: load_or_build_places(inputs, workspace),
        lambda: GridAxes.of_values(
            workspace.write(GRID_AXES, distinct_axis_values(grid_df))
        ),
    )
    climate = Climate(domain_df, local_means_from_cells(cell_means_df, places, axes))
    return workspace.write(CLIMATE_FEATURES, climate.feature_table(reports))


def build_climate_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate the grid into monthly, yearly, gridded and year-and-place tables, and return the last.

    Every reported year and place gets that year's domain statistics and the mean temperature at
    the place's nearest cell; missing values are null. Each run overwrites all four tables.
    """
    inputs = Inputs(spark, data_dir)
    return write_climate_tables(
        inputs, Workspace(spark, output_dir), inputs.read(GRID), inputs.read(REPORTS)
    )
