"""Test model training, persistence and evaluation."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from epitherm.columns import CLIMATE_COLUMNS, LOCAL_MEAN, RATE
from epitherm.errors import MissingColumnsError, UnusableDataError
from epitherm.operators.forest import MAX_DEPTH
from epitherm.operators.training_set import get_fit_partition_count
from epitherm.plans import training, training_table_sql, updates_sql
from epitherm.plans.climate import build_climate_features
from epitherm.plans.readable_models import fit_decision_tree
from epitherm.plans.training import TrainingSettings
from epitherm.plans.training_table import prepare_training_table
from epitherm.sources import schemas
from epitherm.sources.bundle import load_bundle
from tests.support import (
    assert_same_rows,
    copy_tables,
    read_json,
    read_rows,
    roc_auc,
    run_sql,
    to_tuples,
    write_table,
)

FAST_SETTINGS = TrainingSettings(trees=20)


def test_model_without_rate_predicts_held_out_reports(spark, small_data, trained):
    scores = spark.read.parquet(f"{trained}/report_scores_without_rate").toPandas()
    held_out = scores[scores.split == "test"]
    assert scores.notna().all(axis=None)
    assert sorted(scores.record_id) == sorted(
        row["record_id"] for row in read_rows(small_data, schemas.REPORTS)
    )
    assert (scores.prediction_outbreak == (scores.p_outbreak > 0.5)).all()
    assert roc_auc(held_out.outbreak, held_out.p_outbreak) >= 0.8

    report = read_json(trained, "reports/training_without_rate.json")
    assert report["features"] == schemas.UPLOAD_FEATURES.names
    assert sum(report["test_rows"].values()) == len(held_out)
    assert report["metrics"]["accuracy"] == pytest.approx(
        (held_out.outbreak == held_out.prediction_outbreak).mean()
    )


def test_preprocessing_is_fitted_on_train_split_only(spark, small_data, trained):
    train_ids_df = spark.read.parquet(f"{trained}/report_scores_without_rate").where(
        "split = 'train'"
    )
    train_pdf = (
        prepare_training_table(spark, small_data, trained)
        .join(train_ids_df, "record_id", "left_semi")
        .toPandas()
    )
    for feature in load_bundle(
        spark, f"{trained}/models/without_rate"
    ).model.preprocessing.numeric:
        imputed = train_pdf[feature.name].fillna(train_pdf[feature.name].median())
        assert (feature.median, feature.mean, feature.scale) == pytest.approx(
            (train_pdf[feature.name].median(), imputed.mean(), imputed.std(ddof=0))
        )


def test_forest_matches_single_spark_ml_fit_on_full_train_split(
    spark, small_data, data, output
):
    copy_tables(Path(small_data).with_name("sf0.01"), data, schemas.REPORTS)
    scores_df = training.train_without_rate(
        spark, data, output, settings=TrainingSettings(trees=12)
    )
    vector = load_bundle(
        spark, f"{output}/models/without_rate"
    ).model.preprocessing.vector()
    features_df = prepare_training_table(spark, data, output).withColumn(
        "features", array_to_vector(vector)
    )
    train_df = features_df.join(
        scores_df.where("split = 'train'"), "record_id", "left_semi"
    )
    class_counts = dict(train_df.groupBy("outbreak").count().collect())
    assert (total := sum(class_counts.values())) > 20_000

    weight = F.when(F.col("outbreak") == 1, total / (2 * class_counts[1])).otherwise(
        total / (2 * class_counts[0])
    )
    partitioned_df = train_df.repartition(
        get_fit_partition_count(total), "record_id"
    ).sortWithinPartitions("record_id")
    estimator = RandomForestClassifier(
        labelCol="outbreak",
        weightCol="weight",
        numTrees=12,
        maxDepth=MAX_DEPTH,
        seed=42,
    )
    expected_df = estimator.fit(partitioned_df.withColumn("weight", weight)).transform(
        features_df
    )
    assert_same_rows(
        scores_df.select("record_id", "p_outbreak"),
        expected_df.select("record_id", vector_to_array("probability")[1]),
    )


def test_default_model_is_spark_ml_forest_with_300_trees(spark, trained):
    model = RandomForestClassificationModel.load(
        f"{trained}/models/without_rate/v000001/classifier"
    )
    assert (model.getNumTrees, model.getSeed()) == (300, 42)


def test_training_is_independent_of_file_layout_and_row_order(
    spark, small_data, data, tmp_path
):
    reports = read_rows(small_data, schemas.REPORTS)
    for part in range(3):
        write_table(data, schemas.REPORTS, reports[part::3][::-1], part)
    assert_same_rows(
        training.train_without_rate(
            spark, data, tmp_path / "a", settings=FAST_SETTINGS
        ),
        training.train_without_rate(
            spark, small_data, tmp_path / "b", settings=FAST_SETTINGS
        ),
    )
    assert_same_rows(
        fit_decision_tree(spark, data), fit_decision_tree(spark, small_data)
    )


def test_target_leakage_logs_warning(spark, small_data, output, caplog):
    scores = training.train_outbreak_model(
        spark, small_data, output, TrainingSettings(trees=100)
    ).toPandas()
    held_out = scores[scores.split == "test"]
    assert (held_out.outbreak == held_out.prediction_outbreak).mean() >= 0.95
    assert f"{RATE} defines the label" in caplog.text


@pytest.mark.parametrize(
    "rows",
    [
        [{"record_id": n, "rainfall_mm": float(n)} for n in range(4)],
        [{"record_id": n, RATE: 99.0 * (n % 2)} for n in range(4)],
        [
            {"record_id": n, RATE: 99.0 * (n % 2), "rainfall_mm": 1.0, "region": "x"}
            for n in range(6)
        ],
    ],
    ids=["one class", "no feature values", "constant features"],
)
def test_small_degenerate_tables_produce_valid_scores(spark, data, output, rows):
    write_table(data, schemas.REPORTS, rows)
    scores = training.train_without_rate(
        spark, data, output, settings=FAST_SETTINGS
    ).toPandas()
    assert len(scores) == len(rows) and scores.p_outbreak.between(0, 1).all()


def test_training_rejects_empty_input_and_unknown_excluded_column(
    spark, empty_data, awkward_data, output
):
    with pytest.raises(UnusableDataError, match="no rows to learn from"):
        training.train_without_rate(spark, empty_data, output)
    with pytest.raises(MissingColumnsError, match="rate_per_100"):
        training.train_without_rate(
            spark, awkward_data, output, exclude=["rate_per_100"]
        )


def test_pipeline_predicts_first_report_with_and_without_grid(
    spark, awkward_data, data, output, caplog
):
    actual = (
        training.extract_train_predict(spark, awkward_data, output, FAST_SETTINGS)
        .first()
        .asDict()
    )
    expected = run_sql(
        awkward_data, f"{training_table_sql.TRAINING_TABLE} ORDER BY record_id"
    ).to_pylist()[0]
    columns = [
        "record_id",
        "dim_time",
        "dim_geo_code_m49",
        *CLIMATE_COLUMNS,
        "outbreak",
    ]
    assert [actual[name] for name in columns] == pytest.approx(
        [expected[name] for name in columns]
    )
    assert actual["feature_names"] == list(expected)[1:-1]
    assert (actual["train_rows"], actual["test_rows"]) == (283, 122)
    assert read_json(output, "reports/training_table.json")["row_count"] == 405

    copy_tables(awkward_data, data, schemas.REPORTS)
    assert_same_rows(
        training.extract_train_predict(spark, data, output, FAST_SETTINGS),
        [tuple(actual.values())],
    )
    assert "No grid" in caplog.text


def test_retraining_uses_corrected_reports_and_updated_grid(
    spark, awkward_data, data, output
):
    scores_df = training.retrain_after_updates(
        spark, awkward_data, output, FAST_SETTINGS
    )
    copy_tables(awkward_data, data, schemas.ISO_CODES, schemas.CENTROIDS)
    write_table(
        data,
        schemas.REPORTS,
        run_sql(awkward_data, updates_sql.CORRECTED_REPORTS).to_pylist(),
    )
    write_table(
        data, schemas.GRID, run_sql(awkward_data, updates_sql.UPDATED_GRID).to_pylist()
    )
    columns = ["record_id", "outbreak", LOCAL_MEAN]
    assert_same_rows(
        scores_df.select(columns),
        run_sql(data, training_table_sql.TRAINING_TABLE).select(columns),
    )
    assert (
        load_bundle(spark, f"{output}/models/without_rate").model.features.names
        == schemas.UPLOAD_FEATURES.names
    )
