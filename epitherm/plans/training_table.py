"""The training table: incidence reports with their climate features and the outbreak label."""

import logging

from pyspark.sql import DataFrame, SparkSession

from epitherm.columns import LABEL, RATE, RECORD_ID, REPORT_PLACE, REPORT_YEAR
from epitherm.functions.measures import OUTBREAK_THRESHOLD, outbreak_label
from epitherm.operators.features import join_features
from epitherm.plans.climate import compute_climate
from epitherm.sources.csv_files import read_exported_csv, write_csv
from epitherm.sources.inputs import Inputs
from epitherm.sources.schemas import CLIMATE_FEATURES, GRID, REPORTS, Table
from epitherm.sources.workspace import Workspace

__all__ = ["prepare_training_table", "first_reports_preview", "export_training_csv"]

log = logging.getLogger(__name__)


def read_case_reports(inputs: Inputs) -> DataFrame:
    """Read the reports with all their columns, so that extra columns also become features."""
    return inputs.read_all_columns(
        REPORTS, required=[RECORD_ID, REPORT_YEAR, REPORT_PLACE, RATE]
    )


def add_outbreak_label(
    reports: DataFrame, threshold: float = OUTBREAK_THRESHOLD
) -> DataFrame:
    """Add the outbreak label column."""
    return reports.withColumn(LABEL, outbreak_label(threshold))


def join_stored_features(
    reports: DataFrame, inputs: Inputs, workspace: Workspace
) -> DataFrame:
    """Join the stored climate features to the reports; if there are none, warn and return the reports unchanged.

    A standalone run first writes the missing feature table for these reports, if a grid is available.
    """
    if (
        workspace.standalone
        and not workspace.has(CLIMATE_FEATURES)
        and inputs.has(GRID)
    ):
        unpartitioned_table = Table(CLIMATE_FEATURES.name, CLIMATE_FEATURES.schema)
        workspace.write(
            unpartitioned_table, compute_climate(inputs).feature_table(reports)
        )
    if not workspace.has(CLIMATE_FEATURES):
        log.warning(
            "No climate features at %s, so the reports go on without climate columns; run build_climate_features",
            workspace.path(CLIMATE_FEATURES.name),
        )
        return reports
    return join_features(reports, workspace.read(CLIMATE_FEATURES))


def build_training_table_plan(inputs: Inputs) -> DataFrame:
    """Build the training table as one query plan over the inputs, for jobs that scan it once and write nothing."""
    return add_outbreak_label(compute_climate(inputs).attach(read_case_reports(inputs)))


def prepare_training_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: float = OUTBREAK_THRESHOLD,
) -> DataFrame:
    """Join the stored climate features to the reports and label rates above ``threshold`` as outbreaks.

    No report is added or dropped. The climate columns are omitted if there is no feature table.
    """
    inputs = Inputs(spark, data_dir)
    return add_outbreak_label(
        join_stored_features(
            read_case_reports(inputs), inputs, Workspace(spark, output_dir)
        ),
        threshold,
    )


def first_reports_preview(
    spark: SparkSession, data_dir: str, row_count: int = 5
) -> DataFrame:
    """Return the first reports by record ID with their climate features, to spot-check the join."""
    inputs = Inputs(spark, data_dir)
    return compute_climate(inputs).attach(
        inputs.read(REPORTS).orderBy(RECORD_ID).limit(row_count)
    )


def export_training_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the reports with their climate features to CSV, and return the rows read back from the export."""
    inputs = Inputs(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    joined_df = join_stored_features(read_case_reports(inputs), inputs, workspace)
    folder = workspace.path("training_csv")
    write_csv(inputs.spread(joined_df, REPORTS), folder, mode="overwrite")
    return read_exported_csv(spark, folder, joined_df.schema)
