"""Jobs that train and save the random forest outbreak model."""

import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epitherm import storage
from epitherm.columns import (
    CLIMATE_COLUMNS,
    DOMAIN_MEAN,
    LABEL,
    LOCAL_MEAN,
    PREDICTION,
    PROBABILITY,
    RATE,
    RECORD_ID,
    REPORT_PLACE,
    REPORT_YEAR,
    SPLIT,
)
from epitherm.errors import require_columns
from epitherm.functions.measures import OUTBREAK_THRESHOLD
from epitherm.functions.values import array_literal
from epitherm.operators import forest, metrics
from epitherm.operators.preprocessing import MAX_CATEGORIES
from epitherm.operators.scoring import OutbreakModel
from epitherm.operators.split import (
    SEED,
    TEST_FRACTION,
    StratifiedSplit,
    compute_balanced_weights,
)
from epitherm.operators.training_set import TrainingSet
from epitherm.plans.climate import build_climate_features, write_climate_tables
from epitherm.plans.exploration import summarize_table, compute_table_moments
from epitherm.plans.imports import (
    decode_grid_files,
    deduplicate_by_release,
    write_imported_reports,
)
from epitherm.plans.training_table import (
    read_case_reports,
    add_outbreak_label,
    join_stored_features,
)
from epitherm.plans.updates import upsert_grid_deliveries, upsert_incidence_corrections
from epitherm.session import get_parallel_task_count, run_concurrently
from epitherm.sources.bundle import (
    Bundle,
    get_current_version_path,
    load_bundle,
    save_and_reload,
    save_bundle,
)
from epitherm.sources.corrected_reports import CorrectedReports
from epitherm.sources.inputs import Inputs
from epitherm.sources.schemas import (
    CASE_FILES,
    CASE_LINE,
    CENTROIDS,
    GRID,
    GRID_FILES,
    IMPORTED_REPORTS,
    ISO_CODES,
    REPORTS,
    STORED_REPORTS,
    Table,
)
from epitherm.sources.workspace import Workspace, records

__all__ = [
    "train_outbreak_model",
    "train_without_rate",
    "extract_train_predict",
    "retrain_after_updates",
    "retrain_from_raw_files",
]

log = logging.getLogger(__name__)

# Names of the two saved models and the columns each excludes from training by default.
FULL_MODEL = "all_columns"
RATE_FREE_MODEL = "without_rate"
DEFAULT_EXCLUSIONS = {FULL_MODEL: (), RATE_FREE_MODEL: (RATE,)}


@dataclass(frozen=True)
class TrainingSettings:
    """Settings for labelling, the train/test split and model training."""

    threshold: float = OUTBREAK_THRESHOLD
    test_share: float = TEST_FRACTION
    seed: int = SEED
    trees: int = forest.NUM_TREES
    max_depth: int = forest.MAX_DEPTH
    max_categories: int = MAX_CATEGORIES


DEFAULT_SETTINGS = TrainingSettings()


def feature_names(training_table: DataFrame, exclude: Sequence[str]) -> list[str]:
    """Return all training table columns except the key, the label and those in ``exclude``."""
    require_columns(training_table.columns, exclude, "the training table")
    names = [
        name
        for name in training_table.columns
        if name not in (RECORD_ID, LABEL, *exclude)
    ]
    if RATE in names:
        log.warning(
            "%s defines the label and is also a feature, so held-out metrics will flatter the model",
            RATE,
        )
    return names


def read_source_reports(source: str, inputs: Inputs, workspace: Workspace) -> DataFrame:
    """Read the input, corrected or imported reports named by ``source``, including extra columns.

    Corrections contain only the declared schema, so extra columns come from the original report.
    """
    if source == IMPORTED_REPORTS.name:
        return inputs.spark.read.parquet(workspace.path(source)).drop("file_id")
    original_df = read_case_reports(inputs)
    if source == REPORTS.name:
        return original_df
    corrected_df = CorrectedReports(workspace).read().select(REPORTS.schema.names)
    extra_df = original_df.drop(*CASE_LINE.names)
    return (
        corrected_df.join(extra_df, RECORD_ID, "left")
        if len(extra_df.columns) > 1
        else corrected_df
    )


def build_table_and_split(
    reports: DataFrame,
    inputs: Inputs,
    workspace: Workspace,
    settings: TrainingSettings,
    num_folds: int = 1,
) -> tuple[DataFrame, StratifiedSplit]:
    """Build the training table and its split concurrently, as the split needs only keys and labels."""
    joined_df, split = run_concurrently(
        inputs.spark,
        lambda: join_stored_features(reports, inputs, workspace),
        lambda: StratifiedSplit.fit(
            add_outbreak_label(reports, settings.threshold),
            settings.test_share,
            settings.seed,
            num_folds,
        ),
    )
    return add_outbreak_label(joined_df, settings.threshold), split


def build_training_set(
    training_table: DataFrame,
    split: StratifiedSplit,
    exclude: Sequence[str],
    settings: TrainingSettings,
) -> TrainingSet:
    """Select the training rows and fit the preprocessing on them."""
    train_df = training_table.filter(~split.is_test())
    return TrainingSet.learn(
        train_df,
        feature_names(training_table, exclude),
        split.train_sizes,
        settings.max_categories,
    )


def fit_forest_models(
    training_set: TrainingSet, settings: TrainingSettings, depths: Sequence[int]
) -> list[OutbreakModel]:
    """Fit one random forest per depth on a training set."""
    with training_set.examples() as examples:
        forests = [
            forest.build_random_forest(settings.trees, depth, settings.seed).fit(
                examples
            )
            for depth in depths
        ]
    return [
        OutbreakModel(training_set.features, training_set.preprocessing, model)
        for model in forests
    ]


def fit_forest_model(
    training_set: TrainingSet, settings: TrainingSettings
) -> OutbreakModel:
    """Fit a single random forest with the given settings."""
    return fit_forest_models(training_set, settings, [settings.max_depth])[0]


def get_model_folder(inputs: Inputs, workspace: Workspace, name: str) -> str:
    """Return the storage folder of the named model.

    Standalone runs in one Spark application share a folder keyed by a fingerprint of the input
    tables, so they all score with the same model as long as those tables are unchanged.
    """
    if not workspace.standalone:
        return workspace.path(f"models/{name}")
    input_fingerprint = inputs.fingerprint(REPORTS, GRID, ISO_CODES, CENTROIDS)
    return f"{storage.get_application_folder(inputs.spark)}/models/{input_fingerprint}/{name}"


def load_or_train_bundle(
    inputs: Inputs, workspace: Workspace, name: str = RATE_FREE_MODEL
) -> Bundle:
    """Load the named model. If it is missing, a standalone run trains it and any other run fails."""
    folder = get_model_folder(inputs, workspace, name)
    if (
        workspace.standalone
        and name in DEFAULT_EXCLUSIONS
        and get_current_version_path(inputs.spark, folder) is None
    ):
        _, bundle = _fit_bundle(
            REPORTS, inputs, workspace, DEFAULT_EXCLUSIONS[name], DEFAULT_SETTINGS
        )
        save_bundle(inputs.spark, folder, bundle)
    return load_bundle(inputs.spark, folder)


def repartition_for_scoring(df: DataFrame) -> DataFrame:
    """Repartition reports evenly, since scoring a row costs hundreds of times as much as shuffling it."""
    return df.repartition(get_parallel_task_count(df.sparkSession), RECORD_ID)


def summarize_model_quality(confusion_counts: DataFrame) -> dict:
    """Return the metrics, classification report and confusion matrix for one row of confusion counts."""
    return {
        "metrics": records(metrics.with_metrics(confusion_counts))[0],
        "class_report": records(metrics.class_report(confusion_counts)),
        "confusion_matrix": records(metrics.confusion_matrix(confusion_counts)),
    }


def _fit_bundle(
    source: Table,
    inputs: Inputs,
    workspace: Workspace,
    exclude: Sequence[str],
    settings: TrainingSettings,
) -> tuple[DataFrame, Bundle]:
    """Return the training table and a model bundle fitted on its training split."""
    training_table, split = build_table_and_split(
        read_source_reports(source.name, inputs, workspace), inputs, workspace, settings
    )
    model = fit_forest_model(
        build_training_set(training_table, split, exclude, settings), settings
    )
    return training_table, Bundle(model, settings.threshold, split, source.name)


def _write_training_report(
    test_scores: DataFrame,
    bundle: Bundle,
    workspace: Workspace,
    name: str,
    settings: TrainingSettings,
) -> None:
    summary = {
        "settings": asdict(settings),
        "features": bundle.model.features.names,
        "numeric_features": [
            feature.name for feature in bundle.model.preprocessing.numeric
        ],
        "categorical_features": [
            feature.name for feature in bundle.model.preprocessing.categorical
        ],
        "dropped_features": bundle.model.preprocessing.dropped,
        "label_source_is_feature": RATE in bundle.model.features.names,
        "train_rows": bundle.split.train_sizes,
        "test_rows": bundle.split.test_sizes,
        "class_weights": compute_balanced_weights(bundle.split.train_sizes),
        **summarize_model_quality(metrics.counted_now(test_scores)),
    }
    workspace.report(f"training_{name}", summary)


def _train_and_score(
    source: Table,
    inputs: Inputs,
    workspace: Workspace,
    name: str,
    exclude: Sequence[str],
    settings: TrainingSettings,
    extra_output_columns: Sequence[str] = (),
) -> DataFrame:
    """Fit, save and reload a model, then write the reloaded model's scores for all reports and its test metrics."""
    training_table, fitted_bundle = _fit_bundle(
        source, inputs, workspace, exclude, settings
    )
    bundle = save_and_reload(
        inputs.spark,
        get_model_folder(inputs, workspace, name),
        fitted_bundle,
        training_table,
    )
    passthrough_columns = [RECORD_ID, LABEL, *extra_output_columns]
    scores = bundle.model.score(
        repartition_for_scoring(training_table), keep=passthrough_columns
    ).withColumn(SPLIT, bundle.split.side())
    saved_scores = workspace.write_result(
        f"report_scores_{name}",
        scores.select(*passthrough_columns, SPLIT, PREDICTION, PROBABILITY),
    )
    _write_training_report(
        saved_scores.filter(F.col(SPLIT) == "test"), bundle, workspace, name, settings
    )
    return saved_scores


def train_outbreak_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: TrainingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Train, evaluate and save a random forest with every column as a feature, and score all reports.

    The features include the rate that defines the label (target leakage), so this model can only
    reproduce the label from a known rate. Use ``train_without_rate`` for a predictive model.
    """
    inputs = Inputs(spark, data_dir)
    return _train_and_score(
        REPORTS, inputs, Workspace(spark, output_dir), FULL_MODEL, (), settings
    )


def train_without_rate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    exclude: Sequence[str] = DEFAULT_EXCLUSIONS[RATE_FREE_MODEL],
    settings: TrainingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Train, evaluate and save a random forest without the rate feature, and score all reports."""
    inputs = Inputs(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    return _train_and_score(
        REPORTS, inputs, workspace, RATE_FREE_MODEL, exclude, settings
    )


def retrain_after_updates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: TrainingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Upsert corrections and deliveries, rebuild the climate features, and replace the rate-free model.

    The previous model stays active until the new one is fully saved.
    """
    inputs = Inputs(spark, data_dir)
    workspace = Workspace(spark, output_dir).for_whole_chain()
    corrected_df, grid = run_concurrently(
        spark,
        lambda: upsert_incidence_corrections(spark, data_dir, workspace.root),
        lambda: upsert_grid_deliveries(spark, data_dir, workspace.root),
    )
    write_climate_tables(inputs, workspace, grid, corrected_df)
    exclude = DEFAULT_EXCLUSIONS[RATE_FREE_MODEL]
    return _train_and_score(
        STORED_REPORTS,
        inputs,
        workspace,
        RATE_FREE_MODEL,
        exclude,
        settings,
        [LOCAL_MEAN],
    )


def retrain_from_raw_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: TrainingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Retrain the rate-free model from raw NetCDF and CSV case files, including extra case columns.

    An extra column becomes a feature if it has at least one value and its name does not collide with
    a training table column. The previous model stays active until the new one is saved.
    """
    inputs = Inputs(spark, data_dir)
    workspace = Workspace(spark, output_dir).for_whole_chain()
    for table in (CASE_FILES, GRID_FILES):
        inputs.require(table)
    (reports, extra_columns), grid = run_concurrently(
        spark,
        lambda: write_imported_reports(inputs, workspace),
        lambda: storage.checkpoint(
            deduplicate_by_release(
                decode_grid_files(spark, data_dir, workspace.root), "file_id"
            )
        ),
    )
    write_climate_tables(inputs, workspace, grid, reports)

    reserved_names = (RECORD_ID, LABEL, *CLIMATE_COLUMNS)
    exclude = [
        RATE,
        *(
            column.stored_as
            for column in extra_columns
            if column.name in reserved_names or not column.has_values
        ),
    ]
    feature_count = F.lit(
        len(CASE_LINE) + len(extra_columns) + len(CLIMATE_COLUMNS) - len(exclude)
    ).alias("feature_count")
    mean_columns = [DOMAIN_MEAN, LOCAL_MEAN]
    scores = _train_and_score(
        IMPORTED_REPORTS,
        inputs,
        workspace,
        RATE_FREE_MODEL,
        exclude,
        settings,
        mean_columns,
    )
    return scores.select(
        RECORD_ID, LABEL, *mean_columns, feature_count, SPLIT, PREDICTION, PROBABILITY
    )


def extract_train_predict(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: TrainingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Train and save a model from the raw grid and reports, then reload it and score the first report."""
    inputs = Inputs(spark, data_dir)
    workspace = Workspace(spark, output_dir).for_whole_chain()
    if inputs.has(GRID):
        build_climate_features(spark, data_dir, workspace.root)
    else:
        log.warning(
            "No grid at %s; climate features of an earlier run are used if there are any",
            inputs.path(GRID),
        )

    training_table, fitted_bundle = _fit_bundle(
        REPORTS, inputs, workspace, (), settings
    )
    bundle, table_summary = run_concurrently(
        spark,
        lambda: save_and_reload(
            spark,
            get_model_folder(inputs, workspace, FULL_MODEL),
            fitted_bundle,
            training_table,
        ),
        lambda: summarize_table(training_table, compute_table_moments(training_table)),
    )
    workspace.report("training_table", table_summary)
    model, split = bundle.model, bundle.split
    test_scores = model.score(
        repartition_for_scoring(training_table.filter(split.is_test())), keep=[LABEL]
    )
    prediction = model.score(
        training_table.orderBy(RECORD_ID).limit(1), keep=[RECORD_ID, LABEL]
    ).select(
        *[
            name
            for name in (RECORD_ID, REPORT_YEAR, REPORT_PLACE, *CLIMATE_COLUMNS)
            if name in training_table.columns
        ],
        LABEL,
        array_literal(model.features.names, "string").alias("feature_names"),
        F.lit(sum(split.train_sizes.values())).cast("bigint").alias("train_rows"),
        F.lit(sum(split.test_sizes.values())).cast("bigint").alias("test_rows"),
        PREDICTION,
        PROBABILITY,
    )
    saved_prediction, _ = run_concurrently(
        spark,
        lambda: workspace.write_result("example_prediction", prediction),
        lambda: _write_training_report(
            test_scores, bundle, workspace, FULL_MODEL, settings
        ),
    )
    return saved_prediction
