"""Streaming aggregations of temperature readings."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epitherm.columns import CELL_KEYS
from epitherm.operators.grid import (
    compute_cell_yearly_means,
    grid_year,
    compute_monthly_series,
)
from epitherm.operators.revisions import (
    DELIVERY_VERSION,
    READING_KEY,
    filter_usable_deliveries,
)
from epitherm.session import cached
from epitherm.sources.inputs import Inputs
from epitherm.sources.keyed_table import KeyedTable
from epitherm.sources.schemas import (
    BIGINT,
    DATE,
    DELIVERIES,
    DOUBLE,
    GRID,
    INT,
    STORED_GRID,
    Table,
    struct,
)
from epitherm.sources.workspace import Workspace
from epitherm.streaming.pacing import UNTIL_CAUGHT_UP, Pacing

__all__ = ["stream_gridded_yearly_means", "stream_domain_monthly_series"]

LIVE_CELL_MEANS = Table(
    "live_gridded_yearly",
    struct(
        year=INT, latitude=DOUBLE, longitude=DOUBLE, reading_count=BIGINT, t2m_c=DOUBLE
    ),
    "year",
)
LIVE_READINGS = replace(STORED_GRID, name="live_delivered_readings")
LIVE_MONTHLY_SERIES = Table(
    "live_domain_monthly",
    struct(
        valid_time=DATE,
        cell_count=BIGINT,
        reading_count=BIGINT,
        t2m_k=DOUBLE,
        t2m_c=DOUBLE,
        year=INT,
    ),
    "year",
)


def stream_gridded_yearly_means(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pacing: Pacing = UNTIL_CAUGHT_UP,
) -> DataFrame:
    """Update each cell's yearly mean temperature as grid files arrive, in any order.

    Spark keeps a running sum and count per year and cell in state and emits the updated means.
    The count never decreases, so it serves as the row version and makes batch replays idempotent.
    """
    workspace = Workspace(spark, output_dir)
    means_table = KeyedTable(
        workspace, LIVE_CELL_MEANS, ["year", *CELL_KEYS], ["reading_count"]
    )

    def upsert_means(batch_df: DataFrame, _batch_id: int) -> None:
        with cached(batch_df):
            means_table.merge(batch_df)

    means_df = compute_cell_yearly_means(
        Inputs(spark, data_dir).stream(GRID, pacing.files_per_batch)
    )
    writer = means_df.writeStream.outputMode("update").foreachBatch(upsert_means)
    pacing.run(writer, workspace, LIVE_CELL_MEANS.name)
    return means_table.read()


def stream_domain_monthly_series(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pacing: Pacing = UNTIL_CAUGHT_UP,
) -> DataFrame:
    """Update the monthly domain temperature from deliveries that may be revised, duplicated or late.

    A revision must replace a reading, which a running mean cannot do. The latest delivery for each
    time and cell is therefore upserted into a table, and the years affected by a batch are recomputed.
    """
    workspace = Workspace(spark, output_dir)
    readings_table = KeyedTable(workspace, LIVE_READINGS, READING_KEY, DELIVERY_VERSION)

    def update_series(batch_df: DataFrame, _batch_id: int) -> None:
        readings_table.merge(batch_df)
        affected_df = readings_table.read().filter(
            F.col("year").isin(list(readings_table.partition_sizes(batch_df)))
        )
        series_df = compute_monthly_series(
            affected_df,
            F.count("*").alias("cell_count"),
            F.count("t2m").alias("reading_count"),
        )
        workspace.replace_partitions(
            LIVE_MONTHLY_SERIES, series_df.select("*", grid_year())
        )

    deliveries_df = filter_usable_deliveries(
        Inputs(spark, data_dir).stream(DELIVERIES, pacing.files_per_batch)
    )
    pacing.run(
        deliveries_df.writeStream.foreachBatch(update_series),
        workspace,
        LIVE_MONTHLY_SERIES.name,
    )
    return workspace.read_or_empty(LIVE_MONTHLY_SERIES).drop("year")
