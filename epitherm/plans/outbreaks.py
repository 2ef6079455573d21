"""Jobs that analyse reported outbreaks by year, place and temperature."""

from pyspark.sql import DataFrame, SparkSession

from epitherm.operators import outbreaks
from epitherm.operators.grid import grid_year
from epitherm.operators.places import compute_local_yearly_means, with_place_names
from epitherm.plans.climate import compute_climate
from epitherm.plans.grid import domain_yearly_features
from epitherm.plans.places import build_places_from_lists, collect_places_and_axes
from epitherm.session import run_concurrently
from epitherm.sources.inputs import Inputs
from epitherm.sources.schemas import GRID, REPORTS

__all__ = [
    "yearly_outbreaks_with_climate",
    "place_year_outbreak_summary",
    "top_outbreak_places",
    "climate_coverage_audit",
    "outbreaks_by_temperature_band",
    "place_temperature_correlation",
]


def yearly_outbreaks_with_climate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each year's outbreak frequency and mean incidence with its mean temperature."""
    return outbreaks.yearly_outbreaks(
        Inputs(spark, data_dir).read(REPORTS), domain_yearly_features(spark, data_dir)
    )


def place_year_outbreak_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate reports by year and place, with outbreak count, median rate and local temperature."""
    inputs = Inputs(spark, data_dir)
    rate_stats, (places, axes) = run_concurrently(
        spark,
        lambda: outbreaks.rate_statistics(inputs.read(REPORTS)),
        lambda: collect_places_and_axes(inputs),
    )
    local_means = compute_local_yearly_means(inputs.read(GRID), places, axes)
    return with_place_names(outbreaks.with_local_mean(rate_stats, local_means), places)


def top_outbreak_places(
    spark: SparkSession, data_dir: str, place_count: int = 10
) -> DataFrame:
    """Return the top ``place_count`` places per year by number of outbreak reports."""
    inputs = Inputs(spark, data_dir)
    return outbreaks.top_places(
        inputs.read(REPORTS), build_places_from_lists(inputs), place_count
    )


def climate_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify, for each place, why reports have no local temperature after the climate join."""
    inputs = Inputs(spark, data_dir)
    grid, (places, axes) = inputs.read(GRID), collect_places_and_axes(inputs)
    years = grid.select(grid_year()).distinct()
    return outbreaks.coverage_audit(
        inputs.read(REPORTS),
        places,
        axes,
        years,
        compute_local_yearly_means(grid, places, axes),
    )


def outbreaks_by_temperature_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute outbreak frequency for each one-degree band of local yearly temperature."""
    inputs = Inputs(spark, data_dir)
    return outbreaks.temperature_bands(
        inputs.read(REPORTS), compute_climate(inputs).local
    )


def place_temperature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between yearly incidence and local yearly temperature for each place."""
    inputs = Inputs(spark, data_dir)
    return outbreaks.temperature_correlation(
        inputs.read(REPORTS), compute_climate(inputs).local
    )
