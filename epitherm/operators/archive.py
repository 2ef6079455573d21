"""Archived readings, stored as one two-dimensional array per month and tile."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epitherm.operators.grid import compute_cell_yearly_means
from epitherm.operators.revisions import READING_KEY


def flatten_tiles(tiles: DataFrame, deal_strips: bool = True) -> DataFrame:
    """Explode each tile into one row per latitude and longitude; ``t2m`` is null where the arrays are too short.

    Tiles are first split into one strip per latitude. With ``deal_strips``, the strips are
    repartitioned before being exploded, which spreads a very large tile across many tasks.
    """
    strips = tiles.select(
        "*", F.posexplode("latitudes").alias("i", "latitude")
    ).selectExpr(
        "tile_id", "valid_time", "latitude", "longitudes", "get(t2m, i) AS strip"
    )
    partitioned = (
        strips.repartition("tile_id", "valid_time", "latitude")
        if deal_strips
        else strips
    )
    cells = partitioned.select("*", F.posexplode("longitudes").alias("j", "longitude"))
    return cells.selectExpr(
        "tile_id", *READING_KEY, "nanvl(get(strip, j), NULL) AS t2m"
    )


def yearly_means_with_archive(grid: DataFrame, tiles: DataFrame) -> DataFrame:
    """Compute yearly cell means over the grid and the archive, with the count of archived readings.

    Readings are deduplicated by time and cell: the grid row takes precedence, then the most
    recently stored tile. A null value does not fall back to an older one.
    """
    candidates = flatten_tiles(tiles).unionByName(grid, allowMissingColumns=True)
    is_grid_row = F.col("tile_id").isNull()
    deduplicated = candidates.groupBy(*READING_KEY).agg(
        F.bool_or(is_grid_row).alias("in_grid"),
        F.max(F.when(is_grid_row, F.col("t2m"))).alias("grid_t2m"),
        F.max_by("t2m", "tile_id").alias("archived_t2m"),
    )
    readings = deduplicated.withColumn(
        "t2m", F.expr("IF(in_grid, grid_t2m, archived_t2m)")
    )
    return compute_cell_yearly_means(
        readings, F.count_if(~F.col("in_grid")).alias("archive_count")
    )
