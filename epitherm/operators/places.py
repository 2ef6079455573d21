"""The place lookup table and the temperatures at each place's nearest grid cell.

Place codes have at most three digits, so there are at most 1,000 places and they are safe to
broadcast. Districts have no such bound and are counted first.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epitherm.columns import CELL_KEYS, LOCAL_MEAN, REPORT_PLACE
from epitherm.functions.measures import kelvin_to_celsius
from epitherm.operators.grid import compute_cell_yearly_statistics, grid_year
from epitherm.operators.joins import can_broadcast, salted_join
from epitherm.operators.nearest import GridAxes

MAX_PLACE_CODE = 999

# Each district fans out to one row per year, so cells are salted at a lower threshold than ordinary join keys.
DISTRICTS_PER_SALT = 20_000


def build_place_table(iso_codes: DataFrame, centroids: DataFrame) -> DataFrame:
    """Return the centroid and name for each numeric place code, deduplicating by lowest line number.

    Two-letter codes are matched exactly with a null-safe join: ``NA`` is Namibia, not a missing value.
    """
    unique_centroids = centroids.groupBy("iso").agg(
        F.min_by("latitude", "line_no").alias("lat"),
        F.min_by("longitude", "line_no").alias("lon"),
    )
    valid_codes = iso_codes.filter(F.col("country_code").rlike(r"\A[0-9]{1,3}\z"))
    joined = valid_codes.join(
        unique_centroids, F.col("alpha_2").eqNullSafe(F.col("iso"))
    )
    deduplicated = joined.groupBy(
        F.col("country_code").try_cast("bigint").alias("m49")
    ).agg(F.min_by(F.struct("lat", "lon", "name"), "line_no").alias("place"))
    return deduplicated.select("m49", "place.*")


def filter_reported_places(df: DataFrame, reports: DataFrame) -> DataFrame:
    """Keep rows whose place occurs in the reports. Out-of-range codes are ignored to bound the broadcast size."""
    codes = (
        reports.select(REPORT_PLACE)
        .filter(F.col(REPORT_PLACE).between(0, MAX_PLACE_CODE))
        .distinct()
    )
    return df.join(F.broadcast(codes), F.col("m49") == F.col(REPORT_PLACE), "left_semi")


def with_place_names(df: DataFrame, places: DataFrame) -> DataFrame:
    """Insert the place name after the ``m49`` column; the name is null for unknown codes."""
    columns = list(df.columns)
    columns.insert(columns.index("m49") + 1, "name")
    return df.join(F.broadcast(places.select("m49", "name")), "m49", "left").select(
        *columns
    )


def _join_nearest_cell_readings(
    grid: DataFrame, places: DataFrame, axes: GridAxes
) -> DataFrame:
    return grid.join(F.broadcast(axes.cells_of(places, "m49")), list(CELL_KEYS))


def extract_local_series(
    grid: DataFrame, places: DataFrame, axes: GridAxes
) -> DataFrame:
    """Return every grid row at each place's nearest cell, in Celsius, without shuffling the grid."""
    return _join_nearest_cell_readings(grid, places, axes).select(
        "m49", "valid_time", *CELL_KEYS, kelvin_to_celsius(F.col("t2m")).alias("t2m_c")
    )


def compute_local_yearly_means(
    grid: DataFrame, places: DataFrame, axes: GridAxes
) -> DataFrame:
    """Compute the yearly mean at each place's nearest cell; null if the cell has no readings that year."""
    return (
        _join_nearest_cell_readings(grid, places, axes)
        .groupBy(grid_year(), "m49")
        .agg(kelvin_to_celsius(F.avg("t2m")).alias(LOCAL_MEAN))
    )


def local_means_from_cells(
    cell_means: DataFrame, places: DataFrame, axes: GridAxes
) -> DataFrame:
    """Look up each place's yearly mean in precomputed cell means."""
    return _join_nearest_cell_readings(cell_means, places, axes).select(
        "year", "m49", F.col("t2m_c").alias(LOCAL_MEAN)
    )


def compute_district_yearly_statistics(
    grid: DataFrame, districts: DataFrame, district_count: int, axes: GridAxes
) -> DataFrame:
    """Compute yearly temperature statistics for each district inside the grid.

    Statistics are computed once per cell, not once per district, and then joined to the districts.
    The join is salted because districts are skewed towards a few cells. If the districts can be
    broadcast and are fewer than the cells, unused cells are filtered out before the shuffle.
    """
    cells = axes.cells_of(districts, "district_id", "m49")
    if can_broadcast(district_count) and district_count < axes.min_cell_count:
        grid = grid.join(
            F.broadcast(cells.select(*CELL_KEYS)), list(CELL_KEYS), "left_semi"
        )
    joined = salted_join(
        cells,
        compute_cell_yearly_statistics(grid),
        CELL_KEYS,
        "inner",
        DISTRICTS_PER_SALT,
    )
    return joined.select(
        "district_id",
        "year",
        "m49",
        "reading_count",
        "mean_c",
        "std_c",
        "min_c",
        "max_c",
    )
