"""Jobs that incrementally update stored tables from change feeds of new, revised and withdrawn rows.

Inputs are never modified; updated tables are written to the output folder. All jobs are
idempotent and safe to rerun after an interruption.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epitherm.columns import LABEL, REPORT_YEAR
from epitherm.operators.features import Climate
from epitherm.operators.grid import grid_year, compute_yearly_features
from epitherm.operators.nearest import GridAxes, distinct_axis_values
from epitherm.operators.places import local_means_from_cells, compute_local_yearly_means
from epitherm.operators.revisions import (
    DELIVERY_VERSION,
    READING_KEY,
    is_usable_delivery,
    filter_usable_deliveries,
)
from epitherm.plans.climate import (
    CLIMATE_TABLES,
    build_climate_features,
    build_domain_monthly,
    write_climate_tables,
)
from epitherm.plans.grid import recompute_gridded_years
from epitherm.plans.places import load_or_build_places
from epitherm.plans.training_table import add_outbreak_label
from epitherm.session import run_concurrently
from epitherm.sources import schemas
from epitherm.sources.corrected_reports import CorrectedReports
from epitherm.sources.inputs import Inputs
from epitherm.sources.keyed_table import KeyedTable
from epitherm.sources.workspace import Workspace

__all__ = [
    "upsert_grid_deliveries",
    "upsert_incidence_corrections",
    "refresh_climate_features",
]


def _get_stored_grid(workspace: Workspace) -> KeyedTable:
    return KeyedTable(workspace, schemas.STORED_GRID, READING_KEY, DELIVERY_VERSION)


def upsert_grid_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert readings into the stored grid, keeping the latest delivery for each timestamp and cell.

    The first run writes the full grid. Later runs rewrite only the year partitions that have deliveries.
    Deliveries with a missing timestamp or coordinate are quarantined.
    """
    inputs = Inputs(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    deliveries = inputs.read(schemas.DELIVERIES)
    grid = _get_stored_grid(workspace)
    quarantine = KeyedTable(
        workspace, schemas.QUARANTINED_DELIVERIES, ["delivery_id"], ["issued_at"]
    )
    run_concurrently(
        spark,
        lambda: grid.merge(
            filter_usable_deliveries(deliveries),
            inputs.read(schemas.GRID).select("*", grid_year()),
        ),
        lambda: quarantine.merge(
            deliveries.filter(~is_usable_delivery()).withColumn(
                "issue_year", F.year("issued_at")
            )
        ),
    )
    return grid.read().select(*schemas.GRID.schema.names, "delivery_id")


def upsert_incidence_corrections(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    compact: bool = False,
) -> DataFrame:
    """Apply corrections, late reports and withdrawals to the stored reports, and recompute their labels.

    The first run writes the base table. Later runs only append the latest corrections to a
    merge-on-read log; ``compact`` merges the log into a new copy of the table.
    """
    inputs = Inputs(spark, data_dir)
    reports = CorrectedReports(Workspace(spark, output_dir))
    reports.take_in(inputs.read(schemas.CORRECTIONS), inputs.read(schemas.REPORTS))
    if compact:
        reports.compact()
    return add_outbreak_label(reports.read()).select(
        *schemas.REPORTS.schema.names, LABEL, "correction_id"
    )


def refresh_climate_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the grid deliveries and refresh the affected years of the stored climate tables.

    The result matches a full rebuild from the updated grid, followed by a backfill if one was run.
    ``year_delivered`` indicates whether the feed has readings for the row's year. The feed
    determines which years are refreshed, so it must contain every delivery since the last refresh.
    """
    inputs = Inputs(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    deliveries = filter_usable_deliveries(inputs.read(schemas.DELIVERIES))
    grid = _get_stored_grid(workspace)
    actions = [
        lambda: sorted(grid.partition_sizes(deliveries)),
        lambda: upsert_grid_deliveries(spark, data_dir, workspace.root),
    ]
    if workspace.standalone:
        actions.append(lambda: build_climate_features(spark, data_dir, workspace.root))
    affected_years, *_ = run_concurrently(spark, *actions)

    if not all(map(workspace.has, CLIMATE_TABLES)):
        write_climate_tables(
            inputs, workspace, grid.read(), inputs.read(schemas.REPORTS)
        )
    elif affected_years:
        _refresh_years(inputs, workspace, grid.read(), deliveries, affected_years)
    year_delivered = F.coalesce(F.col("year").isin(affected_years), F.lit(False))
    return workspace.read(schemas.CLIMATE_FEATURES).withColumn(
        "year_delivered", year_delivered
    )


def _refresh_years(
    inputs: Inputs,
    workspace: Workspace,
    grid: DataFrame,
    deliveries: DataFrame,
    years: Sequence[int],
) -> None:
    """Recompute ``years`` from the stored grid, never from the partitions being overwritten."""
    year_filter = F.col("year").isin(years)
    readings = grid.filter(year_filter)
    reports = inputs.read(schemas.REPORTS)
    places = load_or_build_places(inputs, workspace)

    def overwrite_partitions(table: schemas.Table, df: DataFrame) -> DataFrame:
        return workspace.replace_partitions(table, df, years)

    def refresh_domain_tables() -> DataFrame:
        domain_monthly = overwrite_partitions(
            schemas.DOMAIN_MONTHLY, build_domain_monthly(readings)
        )
        return overwrite_partitions(
            schemas.DOMAIN_YEARLY,
            compute_yearly_features(domain_monthly.filter(year_filter)),
        )

    known_axis_values = workspace.read(schemas.GRID_AXES)
    new_axis_values = distinct_axis_values(deliveries).subtract(known_axis_values)
    domain_yearly, cell_means, old_axes, axes_unchanged = run_concurrently(
        inputs.spark,
        refresh_domain_tables,
        lambda: overwrite_partitions(
            schemas.GRIDDED_YEARLY,
            recompute_gridded_years(inputs, workspace, readings, years),
        ),
        lambda: GridAxes.of_values(known_axis_values),
        new_axis_values.isEmpty,
    )

    # A delivery at a new coordinate can change a place's nearest cell, which affects all years for that place.
    axes = (
        old_axes
        if axes_unchanged
        else GridAxes.of_values(known_axis_values.union(new_axis_values))
    )
    if (
        axes_unchanged
        or axes.cells_of(places, "m49")
        .subtract(old_axes.cells_of(places, "m49"))
        .isEmpty()
    ):
        climate = Climate(
            domain_yearly,
            local_means_from_cells(cell_means.filter(year_filter), places, axes),
        )
        overwrite_partitions(
            schemas.CLIMATE_FEATURES,
            climate.feature_table(reports.filter(F.col(REPORT_YEAR).isin(years))),
        )
    else:
        climate = Climate(domain_yearly, compute_local_yearly_means(grid, places, axes))
        workspace.write(schemas.CLIMATE_FEATURES, climate.feature_table(reports))
    if not axes_unchanged:
        workspace.write(schemas.GRID_AXES, distinct_axis_values(grid))
