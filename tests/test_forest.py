"""Test that random forest scores are the same for dense and sparse feature vectors."""

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import DenseVector, SparseVector

from epitherm.operators.forest import build_random_forest
from epitherm.operators.preprocessing import VECTOR_COLUMN
from epitherm.operators.scoring import OutbreakModel
from epitherm.operators.split import count_rows_by_class
from epitherm.operators.training_set import TrainingSet
from tests.support import to_tuples


def make_synthetic_reports(spark, num_regions: int):
    return spark.range(900).selectExpr(
        "id AS record_id",
        "IF(id % 11 = 0, NULL, id % 97 * 1.5D) AS rainfall_mm",
        f"IF(id % 13 = 0, NULL, concat('region ', id % {num_regions})) AS region",
        "CAST(id % 97 + id % 7 * 9 > 90 OR id % 40 = 3 AS INT) AS outbreak",
    )


def make_training_set(reports_df) -> TrainingSet:
    return TrainingSet.learn(
        reports_df, ["rainfall_mm", "region"], count_rows_by_class(reports_df)
    )


@pytest.mark.parametrize(
    ("regions", "vector_type"), [(40, DenseVector), (400, SparseVector)]
)
def test_scoring_uses_dense_vectors_unless_high_dimensional(
    spark, monkeypatch, regions, vector_type
):
    training_set = make_training_set(make_synthetic_reports(spark, regions))
    with training_set.examples() as examples_df:
        forest = build_random_forest(5, 4, 42).fit(examples_df)
    reports_df = make_synthetic_reports(spark, regions + 3)
    baseline_df = forest.setFeaturesCol(VECTOR_COLUMN).transform(
        training_set.preprocessing.with_vector(reports_df)
    )
    expected = to_tuples(
        baseline_df.select("record_id", vector_to_array("probability")[1])
    )

    captured_inputs = []
    original_transform = forest.transform
    monkeypatch.setattr(
        forest,
        "transform",
        lambda df: captured_inputs.append(df) or original_transform(df),
    )
    scored_df = OutbreakModel(
        training_set.features, training_set.preprocessing, forest
    ).score(reports_df, ["record_id"])
    assert sorted(to_tuples(scored_df.select("record_id", "p_outbreak"))) == sorted(
        expected
    )
    assert {
        type(vector) for (vector,) in captured_inputs[0].select(VECTOR_COLUMN).collect()
    } == {vector_type}
