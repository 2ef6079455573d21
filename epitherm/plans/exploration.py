"""Jobs that profile the training data and scoring requests before modelling."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epitherm.columns import (
    LABEL,
    RECORD_ID,
    REGION,
    REPORT_NUMERIC_COLUMNS,
    REQUEST_ID,
)
from epitherm.functions.values import get_numeric_columns, quoted
from epitherm.operators import correlation, profile, sketches
from epitherm.operators.order_statistics import Moments, compute_column_moments
from epitherm.operators.ranking import compute_feature_auc
from epitherm.plans.training_table import (
    add_outbreak_label,
    prepare_training_table,
    build_training_table_plan,
)
from epitherm.session import run_concurrently
from epitherm.sources.inputs import Inputs
from epitherm.sources.schemas import REPORTS, REQUESTS
from epitherm.sources.workspace import Workspace, records

__all__ = [
    "explore_training_table",
    "training_table_profile",
    "correlation_matrix",
    "outbreak_label_distribution",
    "region_value_counts",
    "label_leak_check",
    "detect_feature_roles",
    "scoring_input_shift",
    "approx_numeric_quartiles",
    "approx_column_cardinality",
]


def _get_numeric_non_key_columns(df: DataFrame) -> list[str]:
    """Return the numeric column names, excluding the record ID, which is not a measurement."""
    return [name for name in get_numeric_columns(df.schema) if name != RECORD_ID]


def _compute_correlations(inputs: Inputs, df: DataFrame) -> DataFrame:
    return correlation.correlation_matrix(
        inputs.spread(df, REPORTS), _get_numeric_non_key_columns(df)
    )


def compute_table_moments(df: DataFrame) -> dict[str, Moments]:
    """Compute the moments of every column in one scan. For non-numeric columns, only the counts are meaningful."""
    non_numeric_columns = set(df.columns) - set(get_numeric_columns(df.schema))
    non_null_indicators = {
        name: F.when(F.col(quoted(name)).isNotNull(), 0) for name in non_numeric_columns
    }
    return compute_column_moments(df.withColumns(non_null_indicators), df.columns)


def summarize_table(df: DataFrame, moments: Mapping[str, Moments]) -> dict:
    """Return a training table's row count, column types, non-null counts and class distribution for reporting."""
    row_count = moments[LABEL].count
    numeric_columns = get_numeric_columns(df.schema)
    outbreak_count = round(row_count * (moments[LABEL].mean or 0))
    return {
        "row_count": row_count,
        "columns": [
            {
                "column_name": name,
                "data_type": data_type,
                "non_null_count": moments[name].count,
            }
            for name, data_type in df.dtypes
        ],
        "non_numeric_columns": [
            name for name in df.columns if name not in numeric_columns
        ],
        "labels": [
            {LABEL: label, "row_count": count, "share": count / row_count}
            for label, count in enumerate((row_count - outbreak_count, outbreak_count))
            if count
        ],
    }


def explore_training_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the training table's schema, class distribution and correlations, and return its numeric summary."""
    training_df = prepare_training_table(spark, data_dir, output_dir)
    numeric_columns = _get_numeric_non_key_columns(training_df)

    def compute_summaries() -> tuple[dict, DataFrame]:
        moments = compute_table_moments(training_df)
        return summarize_table(training_df, moments), profile.summarize_numeric_columns(
            training_df, {name: moments[name] for name in numeric_columns}
        )

    (table_summary, numeric_summary), correlations = run_concurrently(
        spark,
        compute_summaries,
        lambda: (
            records(_compute_correlations(Inputs(spark, data_dir), training_df))
            if len(numeric_columns) > 1
            else []
        ),
    )
    Workspace(spark, output_dir).report(
        "exploration", {**table_summary, "correlations": correlations}
    )
    return numeric_summary


def training_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the training table's columns with their type, role and non-null count."""
    return profile.profile_schema(build_training_table_plan(Inputs(spark, data_dir)))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the numeric training columns, including the label."""
    inputs = Inputs(spark, data_dir)
    return _compute_correlations(inputs, build_training_table_plan(inputs))


def outbreak_label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count outbreak and non-outbreak reports to measure class imbalance."""
    return profile.compute_class_distribution(
        add_outbreak_label(Inputs(spark, data_dir).read(REPORTS)), LABEL
    ).drop("total_rows")


def region_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the distinct raw values of ``region`` by report count."""
    return profile.build_frequency_table(Inputs(spark, data_dir).read(REPORTS), REGION)


def label_leak_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect numeric features that individually leak the label, such as the rate it is derived from."""
    training_df = build_training_table_plan(Inputs(spark, data_dir))
    return compute_feature_auc(
        training_df,
        [name for name in _get_numeric_non_key_columns(training_df) if name != LABEL],
        LABEL,
    )


def detect_feature_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each request column as numeric or categorical, and compute its encoded width."""
    return profile.profile_feature_roles(
        Inputs(spark, data_dir).read(REQUESTS).drop(REQUEST_ID)
    )


def scoring_input_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift between reports and requests to check whether fitted preprocessing still applies."""
    inputs = Inputs(spark, data_dir)
    requests = (
        inputs.read(REQUESTS).select(REQUEST_ID, *REPORT_NUMERIC_COLUMNS).distinct()
    )
    return profile.compute_feature_drift(
        inputs.read(REPORTS), requests, REPORT_NUMERIC_COLUMNS
    )


def approx_numeric_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the reports' numeric columns in one scan, with approximate quartiles."""
    reports = Inputs(spark, data_dir).read(REPORTS)
    return sketches.compute_column_quartiles(
        reports, _get_numeric_non_key_columns(reports)
    )


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each request column's cardinality to find columns with too many categories to encode."""
    return sketches.estimate_distinct_counts(Inputs(spark, data_dir).read(REQUESTS))
