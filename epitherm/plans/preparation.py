"""Data preparation jobs: train/test splitting, class weighting and feature preprocessing."""

from dataclasses import astuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epitherm import storage
from epitherm.columns import (
    LABEL,
    MEASURE_COLUMNS,
    RATE,
    RECORD_ID,
    REGION,
    REPORT_NUMERIC_COLUMNS,
    REQUEST_ID,
    SPLIT,
)
from epitherm.errors import require_columns
from epitherm.functions.values import quoted, create_local_df
from epitherm.operators import split
from epitherm.operators.preprocessing import (
    MAX_CATEGORIES,
    Preprocessing,
    fit_categorical,
    fit_numeric,
    most_frequent,
)
from epitherm.operators.sketches import impute_with_approximate_medians
from epitherm.plans.training_table import (
    read_case_reports,
    add_outbreak_label,
    join_stored_features,
)
from epitherm.session import run_concurrently
from epitherm.sources.inputs import Inputs
from epitherm.sources.schemas import REPORTS, REQUESTS
from epitherm.sources.workspace import Workspace

__all__ = [
    "stratified_split",
    "approx_stratified_split",
    "balanced_class_weights",
    "fit_numeric_preprocessing",
    "impute_missing_features",
    "approx_median_imputation",
    "standardize_features",
    "one_hot_region",
    "assemble_feature_vectors",
]


def _read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return add_outbreak_label(Inputs(spark, data_dir).read(REPORTS)).select(
        RECORD_ID, LABEL
    )


def _numeric_feature_exprs(fitted_exprs: dict[str, Column]) -> list[Column]:
    """Return each numeric feature's fitted expression; features that were all null are only cast to double."""
    return [
        fitted_exprs.get(name, F.col(name).cast("double")).alias(name)
        for name in REPORT_NUMERIC_COLUMNS
    ]


def _save_and_reload_preprocessing(
    preprocessing: Preprocessing, workspace: Workspace, name: str
) -> Preprocessing:
    path = workspace.path(f"preprocessing/{name}.json")
    storage.write_json(workspace.spark, path, preprocessing.to_dict())
    return Preprocessing.from_dict(storage.read_json(workspace.spark, path))


def stratified_split(
    spark: SparkSession,
    data_dir: str,
    test_share: float = split.TEST_FRACTION,
    seed: int = split.SEED,
) -> DataFrame:
    """Assign reports to a reproducible random train/test split with exact class proportions."""
    labels = _read_labels(spark, data_dir)
    return labels.withColumn(
        SPLIT, split.StratifiedSplit.fit(labels, test_share, seed).side()
    )


def approx_stratified_split(
    spark: SparkSession,
    data_dir: str,
    test_share: float = split.TEST_FRACTION,
    seed: int = split.SEED,
) -> DataFrame:
    """Split reports by hash in approximately the given proportion; assignments are stable as the table grows."""
    return _read_labels(spark, data_dir).withColumn(
        SPLIT, split.assign_hash_split(test_share, seed)
    )


def balanced_class_weights(
    spark: SparkSession, data_dir: str, test_share: float = split.TEST_FRACTION
) -> DataFrame:
    """Compute class weights that give both classes equal total weight in the training set."""
    class_sizes = split.count_rows_by_class(_read_labels(spark, data_dir))
    train_sizes = split.compute_remaining_sizes(
        class_sizes, split.compute_test_sizes(class_sizes, test_share)
    )
    rows = [
        (label, train_sizes[label], weight)
        for label, weight in split.compute_balanced_weights(train_sizes).items()
    ]
    return create_local_df(
        spark, rows, f"{LABEL} int, train_count bigint, weight double"
    )


def fit_numeric_preprocessing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit each numeric feature's imputation value, mean and scale on all reports, and save them for scoring."""
    workspace = Workspace(spark, output_dir)
    fitted = Preprocessing.fit(
        Inputs(spark, data_dir).read(REPORTS), REPORT_NUMERIC_COLUMNS
    )
    preprocessing = _save_and_reload_preprocessing(fitted, workspace, "numeric")
    workspace.report(
        "numeric_preprocessing", {"dropped_features": preprocessing.dropped}
    )
    schema = (
        "feature string, missing_count bigint, median double, mean double, scale double"
    )
    return create_local_df(spark, map(astuple, preprocessing.numeric), schema)


def impute_missing_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing request features with the reports' medians and most frequent region."""
    inputs = Inputs(spark, data_dir)
    reports = inputs.read(REPORTS)
    numeric_features, region_mode = run_concurrently(
        spark,
        lambda: fit_numeric(reports, REPORT_NUMERIC_COLUMNS),
        lambda: most_frequent(reports, REGION),
    )
    requests = (
        inputs.read(REQUESTS)
        .select(REQUEST_ID, *REPORT_NUMERIC_COLUMNS, REGION)
        .distinct()
    )
    imputed_exprs = _numeric_feature_exprs(
        {feature.name: feature.filled() for feature in numeric_features}
    )
    return requests.select(
        REQUEST_ID, *imputed_exprs, F.coalesce(REGION, F.lit(region_mode)).alias(REGION)
    )


def approx_median_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing report measures with approximate medians computed in a single scan."""
    return impute_with_approximate_medians(
        Inputs(spark, data_dir).read(REPORTS), RECORD_ID, MEASURE_COLUMNS
    )


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the reports' numeric features and standardize them to zero mean and unit variance."""
    reports = Inputs(spark, data_dir).read(REPORTS)
    scaled_exprs = {
        feature.name: feature.standardized()
        for feature in fit_numeric(reports, REPORT_NUMERIC_COLUMNS)
    }
    return reports.select(RECORD_ID, *_numeric_feature_exprs(scaled_exprs))


def one_hot_region(
    spark: SparkSession, data_dir: str, max_categories: int = MAX_CATEGORIES
) -> DataFrame:
    """One-hot encode each request's region using the regions in the reports; unseen regions encode as all zeros."""
    inputs = Inputs(spark, data_dir)
    encoder = fit_categorical(inputs.read(REPORTS), REGION, max_categories)
    requests = inputs.read(REQUESTS).select(REQUEST_ID, REGION).distinct()
    return requests.select(
        REQUEST_ID,
        encoder.index().alias("category_index"),
        encoder.indicators().alias("indicators"),
    )


def assemble_feature_vectors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_categories: int = MAX_CATEGORIES,
) -> DataFrame:
    """Fit all preprocessing on the training table, save it, and assemble a feature vector for each request."""
    inputs = Inputs(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    features = join_stored_features(read_case_reports(inputs), inputs, workspace).drop(
        RECORD_ID, RATE
    )
    requests = inputs.read(REQUESTS)
    require_columns(requests.columns, features.columns, REQUESTS.name)
    preprocessing = _save_and_reload_preprocessing(
        Preprocessing.fit(features, features.columns, max_categories),
        workspace,
        "vectors",
    )
    distinct_requests = requests.select(
        REQUEST_ID, *map(quoted, features.columns)
    ).distinct()
    return distinct_requests.select(
        REQUEST_ID, preprocessing.vector().alias("features")
    )
