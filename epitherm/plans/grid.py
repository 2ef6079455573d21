"""Jobs that depend only on the temperature grid and its packed archive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epitherm import storage
from epitherm.columns import CELL_KEYS
from epitherm.operators import grid as reductions
from epitherm.operators.archive import flatten_tiles, yearly_means_with_archive
from epitherm.operators.sketches import compute_group_quartiles
from epitherm.sources.inputs import Inputs
from epitherm.sources.schemas import ARCHIVE, GRID, GRIDDED_YEARLY, STORED_GRID
from epitherm.sources.workspace import Workspace

__all__ = [
    "domain_monthly_series",
    "domain_yearly_features",
    "gridded_yearly_means",
    "grid_extent",
    "grid_completeness",
    "cell_temperature_anomalies",
    "cell_warming_trend",
    "approx_yearly_temperature_quartiles",
    "flatten_grid_archive",
    "backfill_archive_years",
]

# Stored in the gridded table's directory so that a full rebuild removes the marker along with the backfilled data.
BACKFILLED_MARKER = f"{GRIDDED_YEARLY.name}/_BACKFILLED"


def build_gridded_yearly(grid: DataFrame) -> DataFrame:
    """Compute yearly means per cell without archive data, setting ``archive_count`` to 0."""
    return reductions.compute_cell_yearly_means(grid).withColumn(
        "archive_count", F.lit(0).cast("bigint")
    )


def recompute_gridded_years(
    inputs: Inputs, workspace: Workspace, readings: DataFrame, years: Sequence[int]
) -> DataFrame:
    """Recompute the gridded table's rows for the given years, including archive data if a backfill has run."""
    if not storage.exists(inputs.spark, workspace.path(BACKFILLED_MARKER)):
        return build_gridded_yearly(readings)
    tiles = inputs.read(ARCHIVE).filter(reductions.in_years(years))
    return yearly_means_with_archive(readings.select(GRID.schema.names), tiles)


def domain_monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the whole grid for each month, in Kelvin and Celsius."""
    return reductions.compute_monthly_series(Inputs(spark, data_dir).read(GRID))


def domain_yearly_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, standard deviation, minimum and maximum of each year's monthly grid means."""
    return reductions.compute_yearly_features(domain_monthly_series(spark, data_dir))


def gridded_yearly_means(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each cell's yearly mean temperature, partitioned by year, overwriting any previous output."""
    yearly_means = Workspace(spark, output_dir).write(
        GRIDDED_YEARLY, build_gridded_yearly(Inputs(spark, data_dir).read(GRID))
    )
    return yearly_means.select("year", *CELL_KEYS, "t2m_c")


def grid_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the grid's bounding box, time range and axis lengths."""
    return reductions.compute_extent(Inputs(spark, data_dir).read(GRID))


def grid_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of grid cells with readings in each month, since missing readings bias the domain mean."""
    return reductions.compute_completeness(Inputs(spark, data_dir).read(GRID))


def cell_temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reading's deviation from the mean for its cell and calendar month."""
    return reductions.compute_anomalies(Inputs(spark, data_dir).read(GRID))


def cell_warming_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each cell's warming per decade, using only complete years to avoid seasonal bias."""
    return reductions.compute_warming_trend(Inputs(spark, data_dir).read(GRID))


def approx_yearly_temperature_quartiles(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Compute approximate quartiles of each year's readings, in Kelvin, in a single scan."""
    readings = Inputs(spark, data_dir).read(GRID).select(reductions.grid_year(), "t2m")
    return compute_group_quartiles(readings, "year", "t2m")


def flatten_grid_archive(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Explode the archive's arrays into one row per tile and cell, and write the result partitioned by year."""
    readings = flatten_tiles(Inputs(spark, data_dir).read(ARCHIVE)).select(
        "*", reductions.grid_year()
    )
    return (
        Workspace(spark, output_dir)
        .write_result("archive_readings", readings, partition_by="year")
        .drop("year")
    )


def backfill_archive_years(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill the yearly gridded table with historical readings from the archive.

    Years present in the archive are recomputed and their partitions overwritten, so the job is
    idempotent. If deliveries have been merged into a stored grid, that grid is used.
    """
    inputs = Inputs(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    tiles = inputs.read(ARCHIVE)
    grid = (
        workspace.read(STORED_GRID).select(GRID.schema.names)
        if workspace.has(STORED_GRID)
        else inputs.read(GRID)
    )
    years = sorted(
        row.year for row in tiles.select(reductions.grid_year()).distinct().collect()
    )
    in_archive_years = reductions.in_years(years)
    backfilled = yearly_means_with_archive(grid.filter(in_archive_years), tiles)
    if workspace.has(GRIDDED_YEARLY):
        workspace.replace_partitions(GRIDDED_YEARLY, backfilled, years)
    else:
        workspace.write(
            GRIDDED_YEARLY,
            backfilled.unionByName(
                build_gridded_yearly(grid.filter(~in_archive_years))
            ),
        )
    storage.write_text(spark, workspace.path(BACKFILLED_MARKER))
    return workspace.read(GRIDDED_YEARLY)
