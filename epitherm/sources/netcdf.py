"""Read NetCDF climate files into a long-format temperature grid."""

from collections.abc import Callable
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from epitherm import storage
from epitherm.errors import MissingInputError
from epitherm.operators.archive import flatten_tiles
from epitherm.session import get_parallel_task_count
from epitherm.sources import netcdf_slabs
from epitherm.sources.schemas import ARCHIVE, STRING, struct

cloudpickle.register_pickle_by_value(netcdf_slabs)

VALUES_PER_SLAB = 250_000


def read_grid_files(
    spark: SparkSession,
    path: str,
    variable: str = "t2m",
    values_per_slab: int = VALUES_PER_SLAB,
) -> DataFrame:
    """Read the ``.nc`` files at or under ``path`` into one row per file, time step and cell.

    Headers are read first to split each file into slabs. Only the slab metadata is shuffled;
    each task then fetches its own byte ranges, so a single large file is decoded across the cluster
    just like many small ones. Packed values are unpacked and fill values become null.
    """
    if not storage.exists(spark, path):
        raise MissingInputError(f"Grid files not found at {path}")
    files_df = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter="*.nc", recursiveFileLookup=True)
        .load(path)
    )
    num_tasks = get_parallel_task_count(spark)
    slab_schema = StructType.fromDDL(netcdf_slabs.SLAB_SCHEMA)
    list_slabs = partial(
        netcdf_slabs.list_slabs, name=variable, values_per_slab=values_per_slab
    )
    slabs_df = _expand_with_arrow(
        files_df.select("path").coalesce(num_tasks), list_slabs, slab_schema
    )
    repartitioned_df = slabs_df.repartition(num_tasks, "path", "step", "first_row")
    tile_schema = StructType([*struct(tile_id=STRING), *ARCHIVE.schema[1:]])
    tiles_df = _expand_with_arrow(
        repartitioned_df, partial(netcdf_slabs.decode_slab, name=variable), tile_schema
    )
    return flatten_tiles(tiles_df, deal_strips=False).withColumnRenamed(
        "tile_id", "path"
    )


def decode_file_contents(
    files_df: DataFrame, variable: str = "t2m", values_per_slab: int = VALUES_PER_SLAB
) -> DataFrame:
    """Decode files stored as (``file_id``, ``content``) rows into bounded-size tiles in the archive format.

    ``tile_id`` is the file ID. A file that cannot be read in full produces no tiles, only a single
    row with the error in ``problem``.
    """
    decode = partial(
        netcdf_slabs.decode_content, name=variable, values_per_slab=values_per_slab
    )
    return _expand_with_arrow(
        files_df.select("file_id", "content"),
        decode,
        StructType([*ARCHIVE.schema, *struct(problem=STRING)]),
    )


def _expand_with_arrow(
    df: DataFrame, expand: Callable, schema: StructType
) -> DataFrame:
    return df.mapInArrow(
        partial(
            netcdf_slabs.expand_rows, expand=expand, schema=to_arrow_schema(schema)
        ),
        schema,
    )
