"""Convert labelled rows into weighted feature vectors for training Spark ML classifiers."""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from epitherm.columns import LABEL, RECORD_ID
from epitherm.errors import UnusableDataError
from epitherm.functions.values import quoted
from epitherm.operators.preprocessing import (
    MAX_CATEGORIES,
    VECTOR_COLUMN,
    Preprocessing,
)
from epitherm.operators.split import (
    ClassSizes,
    compute_balanced_weights,
    lookup_by_class,
)
from epitherm.session import cached
from epitherm.storage import checkpoint

WEIGHT = "weight"

ROWS_PER_TASK = 250_000
MIN_ROWS_PER_TASK = 10_000
SMALL_FIT_TASKS = 8
FITTED_ROWS_PER_CORE = 2 * ROWS_PER_TASK

# Declaring the class count saves Spark ML a scan and keeps the model binary if one class is absent.
_BINARY_LABEL = {"ml_attr": {"type": "nominal", "num_vals": 2}}


def get_fit_partition_count(row_count: int) -> int:
    """Return a fit's partition count. It affects seeded sampling, so it depends on data size, not cluster size."""
    return max(
        1,
        math.ceil(row_count / ROWS_PER_TASK),
        min(SMALL_FIT_TASKS, row_count // MIN_ROWS_PER_TASK),
    )


def get_max_concurrent_fits(spark: SparkSession, row_count: int) -> int:
    """Return how many fits of this size may run concurrently.

    Small fits use the cores that others leave idle. A large fit saturates all cores alone, and as
    each fit caches its own copy of the data, a second would only spill the first one's cache to disk.
    """
    return max(
        1,
        spark.sparkContext.defaultParallelism
        * FITTED_ROWS_PER_CORE
        // max(1, row_count),
    )


@dataclass(frozen=True)
class TrainingSet:
    """Training rows with the preprocessing and class weights fitted on those rows only."""

    rows: DataFrame
    sizes: ClassSizes
    preprocessing: Preprocessing

    @classmethod
    def learn(
        cls,
        df: DataFrame,
        features: Sequence[str],
        sizes: ClassSizes,
        max_categories: int = MAX_CATEGORIES,
    ) -> "TrainingSet":
        """Fit the preprocessing on the labelled ``df``, given its precomputed class ``sizes``.

        The rows are first repartitioned and sorted by record ID, so that a seeded fit is independent of
        storage layout, and checkpointed, so that later passes do not reread or rejoin the inputs.
        """
        if not (size := sum(sizes.values())):
            raise UnusableDataError("There are no rows to learn from")
        selected_df = df.select(RECORD_ID, LABEL, *map(quoted, features))
        df = checkpoint(
            selected_df.repartition(
                get_fit_partition_count(size), RECORD_ID
            ).sortWithinPartitions(RECORD_ID)
        )
        return cls(df, sizes, Preprocessing.fit(df, features, max_categories))

    @property
    def features(self) -> StructType:
        """The schema of the feature columns."""
        return self.rows.drop(RECORD_ID, LABEL).schema

    @contextmanager
    def examples(self) -> Iterator[DataFrame]:
        """Yield the ``features``, ``label`` and ``weight`` of all rows, cached until the context exits."""
        examples_df = self.preprocessing.with_vector(self.rows).select(
            F.col(VECTOR_COLUMN).alias(
                "features",
                metadata={"ml_attr": {"num_attrs": self.preprocessing.model_width}},
            ),
            F.col(LABEL).cast("double").alias("label", metadata=_BINARY_LABEL),
            lookup_by_class(compute_balanced_weights(self.sizes)).alias(WEIGHT),
        )
        with cached(examples_df):
            yield examples_df
