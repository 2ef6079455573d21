"""Aggregations over the long-format temperature grid: one row per time and cell, ``t2m`` in Kelvin.

All cells and time steps are weighted equally. Missing readings are skipped.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epitherm.columns import CELL_KEYS, DOMAIN_MAX, DOMAIN_MEAN, DOMAIN_MIN, DOMAIN_STD
from epitherm.functions.measures import kelvin_to_celsius

ALL_MONTHS_MASK = 0b1111_1111_1111


def grid_year() -> Column:
    """Return the calendar year of a reading."""
    return F.year("valid_time").alias("year")


def in_years(years: Sequence[int]) -> Column:
    """Build a filter for readings in the given years; the date range lets the scan prune row groups."""
    if not years:
        return F.lit(False)
    span = F.expr(
        f"valid_time >= make_date({min(years)}, 1, 1) AND valid_time <= make_date({max(years)}, 12, 31)"
    )
    return span & F.year("valid_time").isin(list(years))


def compute_monthly_series(grid: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute the grid-wide mean and any ``extra_aggs`` per time step; the mean is null without readings."""
    means = grid.groupBy("valid_time").agg(*extra_aggs, F.avg("t2m").alias("t2m_k"))
    return means.withColumn("t2m_c", kelvin_to_celsius(F.col("t2m_k")))


def compute_yearly_features(monthly: DataFrame) -> DataFrame:
    """Compute the yearly mean, sample standard deviation, min and max of ``compute_monthly_series`` output."""
    return monthly.groupBy(grid_year()).agg(
        F.avg("t2m_c").alias(DOMAIN_MEAN),
        F.stddev_samp("t2m_c").alias(DOMAIN_STD),
        F.min("t2m_c").alias(DOMAIN_MIN),
        F.max("t2m_c").alias(DOMAIN_MAX),
    )


def compute_cell_yearly_means(grid: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute the count, mean and any ``extra_aggs`` for each year and cell that has readings."""
    readings = grid.filter(F.col("t2m").isNotNull())
    return readings.groupBy(grid_year(), *CELL_KEYS).agg(
        F.count("*").alias("reading_count"),
        *extra_aggs,
        kelvin_to_celsius(F.avg("t2m")).alias("t2m_c"),
    )


def compute_cell_yearly_statistics(grid: DataFrame) -> DataFrame:
    """Compute count, mean, sample standard deviation, min and max per year and cell, even without readings."""
    return grid.groupBy(grid_year(), *CELL_KEYS).agg(
        F.count("t2m").alias("reading_count"),
        kelvin_to_celsius(F.avg("t2m")).alias("mean_c"),
        F.stddev_samp("t2m").alias("std_c"),
        kelvin_to_celsius(F.min("t2m")).alias("min_c"),
        kelvin_to_celsius(F.max("t2m")).alias("max_c"),
    )


def compute_extent(grid: DataFrame) -> DataFrame:
    """Return one row with the bounding box, the time span and the length of each axis."""
    axes = ("valid_time", *CELL_KEYS)
    axis_values = grid.groupingSets([[axis] for axis in axes], *axes).count()
    return axis_values.agg(
        F.min("latitude").alias("lat_min"),
        F.max("latitude").alias("lat_max"),
        F.min("longitude").alias("lon_min"),
        F.max("longitude").alias("lon_max"),
        F.min("valid_time").alias("first_time"),
        F.max("valid_time").alias("last_time"),
        F.count("latitude").alias("latitude_count"),
        F.count("longitude").alias("longitude_count"),
        F.count("valid_time").alias("time_count"),
    )


def compute_completeness(grid: DataFrame) -> DataFrame:
    """Compare each time step's reading count with the full grid size and the number of cells that ever report.

    Rows are unique by time and cell, so gaps are derived from two counts without materializing
    the cross product of the axes.
    """
    cells = grid.groupBy(*CELL_KEYS).agg(F.count("t2m").alias("readings"))
    cell_totals = cells.select(
        F.struct(
            (F.count_distinct("latitude") * F.count_distinct("longitude")).alias(
                "cells"
            ),
            F.count_if(F.col("readings") > 0).alias("reporting_cells"),
        )
    )
    counts_by_time = grid.groupBy("valid_time").agg(
        F.count("t2m").alias("reading_count")
    )
    return counts_by_time.withColumn("lattice", cell_totals.scalar()).selectExpr(
        "valid_time",
        "lattice.cells AS expected_cells",
        "reading_count",
        "reading_count / lattice.cells AS reading_share",
        "lattice.reporting_cells - reading_count AS gap_count",
    )


def compute_anomalies(grid: DataFrame) -> DataFrame:
    """Compute each reading's deviation from the mean of its cell and calendar month over all years.

    A window partition holds one cell's readings for one calendar month, so the number of years bounds its size.
    """
    cell_month_window = Window.partitionBy(*CELL_KEYS, F.month("valid_time"))
    readings = grid.filter(F.col("t2m").isNotNull()).withColumn(
        "normal_k", F.avg("t2m").over(cell_month_window)
    )
    return readings.select(
        "valid_time",
        *CELL_KEYS,
        kelvin_to_celsius(F.col("normal_k")).alias("normal_c"),
        (F.col("t2m") - F.col("normal_k")).alias("anomaly_c"),
    )


def compute_warming_trend(grid: DataFrame) -> DataFrame:
    """Compute each cell's least-squares trend per decade, using only years with readings in all twelve months."""
    month_bit = F.expr("IF(t2m IS NULL, 0, shiftleft(1, month(valid_time) - 1))")
    yearly_means = grid.groupBy(grid_year(), *CELL_KEYS).agg(
        F.when(
            F.bit_or(month_bit) == ALL_MONTHS_MASK, kelvin_to_celsius(F.avg("t2m"))
        ).alias("full_year_c")
    )
    return yearly_means.groupBy(*CELL_KEYS).agg(
        F.count("full_year_c").alias("year_count"),
        F.avg("full_year_c").alias("mean_c"),
        (10 * F.regr_slope("full_year_c", "year")).alias("trend_c_per_decade"),
    )
