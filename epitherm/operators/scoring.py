"""Align rows to a trained model's schema and score them."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import (
    ClassificationModel,
    ProbabilisticClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from epitherm.columns import PREDICTION, PROBABILITY
from epitherm.errors import require_columns
from epitherm.functions.values import quoted, nan_to_null
from epitherm.operators.preprocessing import VECTOR_COLUMN, Preprocessing

DECISION_THRESHOLD = 0.5

# Longer vectors are nearly all zeros and stay sparse; the scores are the same either way.
MAX_DENSE_WIDTH = 256


@dataclass(frozen=True)
class OutbreakModel:
    """A classifier with its training feature schema and fitted preprocessing."""

    features: StructType
    preprocessing: Preprocessing
    classifier: ClassificationModel

    @property
    def score_columns(self) -> list[str]:
        """The columns that ``score`` adds; a support vector machine has no probability."""
        has_probability = isinstance(self.classifier, ProbabilisticClassificationModel)
        return [PREDICTION, PROBABILITY] if has_probability else [PREDICTION]

    def align(self, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Select only the ``keep`` columns, followed by the features ordered and cast to match the training schema."""
        require_columns(df.columns, self.features.names, "the rows to score")
        casts = [
            f"CAST({quoted(field.name)} AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
            for field in self.features
        ]
        return nan_to_null(df).selectExpr(
            *[quoted(name) for name in keep if name not in self.features.names], *casts
        )

    def score(self, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Return the aligned rows with their scores. This needs no shuffle, so it also works on streams."""
        aligned_df = self.align(df, keep)
        transformed_df = self._transform(self._with_vector(aligned_df))
        prediction = (
            F.col(PROBABILITY) > DECISION_THRESHOLD
            if PROBABILITY in self.score_columns
            else F.col("_class")
        )
        scored_df = transformed_df.withColumn(PREDICTION, prediction.cast("int"))
        return scored_df.selectExpr(
            *map(quoted, aligned_df.columns), *self.score_columns
        )

    def _with_vector(self, df: DataFrame) -> DataFrame:
        """Add the feature vector. Prefer dense for random forests, where sparse lookups cost a search at every node."""
        is_forest = isinstance(self.classifier, RandomForestClassificationModel)
        if is_forest and 0 < len(self.preprocessing.element_sources) <= MAX_DENSE_WIDTH:
            return df.withColumn(
                VECTOR_COLUMN, array_to_vector(self.preprocessing.vector())
            )
        return self.preprocessing.with_vector(df)

    def _transform(self, df: DataFrame) -> DataFrame:
        """Apply the Spark ML classifier, using column names that cannot collide with feature names."""
        classifier = (
            self.classifier.setFeaturesCol(VECTOR_COLUMN)
            .setPredictionCol("_class")
            .setRawPredictionCol("")
        )
        if PROBABILITY not in self.score_columns:
            return classifier.transform(df)
        transformed_df = classifier.setProbabilityCol("_probability").transform(df)
        return transformed_df.withColumn(
            PROBABILITY, vector_to_array("_probability")[1]
        )
