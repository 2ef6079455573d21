"""The class-weighted random forest and its feature importances by source column."""

from collections.abc import Sequence

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)

from epitherm.operators.training_set import WEIGHT

NUM_TREES = 300
MAX_DEPTH = 5


def build_random_forest(
    num_trees: int, max_depth: int, seed: int
) -> RandomForestClassifier:
    """Build a classifier whose trees each sample from all rows and consider sqrt(n) of n features per split."""
    return RandomForestClassifier(
        numTrees=num_trees,
        maxDepth=max_depth,
        featureSubsetStrategy="sqrt",
        weightCol=WEIGHT,
        seed=seed,
    )


def aggregate_feature_importances(
    model: RandomForestClassificationModel,
    element_sources: Sequence[str],
    features: Sequence[str],
) -> list[tuple[str, float]]:
    """Sum impurity-based importances by source column, sorted by descending importance and then by name."""
    importances = dict.fromkeys(features, 0.0)
    for source, importance in zip(
        element_sources, model.featureImportances.toArray().tolist()
    ):
        importances[source] += importance
    return sorted(importances.items(), key=lambda entry: (-entry[1], entry[0]))
