"""Fit and apply feature imputation, scaling and encoding.

The fitted state is a few values per column. They are applied as literals in a projection,
so rows are transformed independently and the same code works for batch and streaming.
"""

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epitherm.errors import UnusableDataError
from epitherm.functions.values import (
    array_literal,
    to_sql_literal,
    get_numeric_columns,
    quoted,
)
from epitherm.operators.order_statistics import (
    Moments,
    compute_column_moments,
    compute_exact_quantiles,
)
from epitherm.operators.profile import value_counts
from epitherm.session import run_concurrently

log = logging.getLogger(__name__)

MAX_CATEGORIES = 10_000
VECTOR_COLUMN = "_vector"


@dataclass(frozen=True)
class NumericFeature:
    """A numeric column's imputation value, and its mean and scale after imputation."""

    name: str
    missing_count: int
    median: float
    mean: float
    scale: float

    @classmethod
    def of_moments(cls, name: str, moments: Moments, median: float) -> "NumericFeature":
        """Build the feature from its non-null moments. Imputing a constant lets us update them without a rescan."""
        missing_fraction = moments.missing / (moments.missing + moments.count)
        delta = median - moments.mean
        variance = (1 - missing_fraction) * (
            moments.variance + missing_fraction * delta * delta
        )
        return cls(
            name,
            moments.missing,
            median,
            moments.mean + missing_fraction * delta,
            math.sqrt(variance) or 1.0,
        )

    def filled(self) -> Column:
        """Return the column with nulls replaced by the training median."""
        return F.expr(self._filled_sql())

    def standardized(self) -> Column:
        """Return the imputed value's z-score, using the training mean and population standard deviation."""
        return F.expr(
            f"({self._filled_sql()} - {to_sql_literal(self.mean)}) / {to_sql_literal(self.scale)}"
        )

    def _filled_sql(self) -> str:
        return f"coalesce(CAST({quoted(self.name)} AS DOUBLE), {to_sql_literal(self.median)})"


@dataclass(frozen=True)
class CategoricalFeature:
    """A categorical column's imputation value, and its categories in code point order."""

    name: str
    most_frequent: str | None
    categories: Sequence[str]

    def index(self) -> Column:
        """Return the 0-based category index after imputation, or null for a category unseen in training."""
        return F.nullifzero(self._position()) - 1

    def nominal(self, name: str) -> Column:
        """Return the index with nominal metadata to save an encoder scan. Unseen values get the last, dropped index."""
        metadata = {
            "ml_attr": {"type": "nominal", "num_vals": len(self.categories) + 1}
        }
        return (
            F.coalesce(self.index(), F.lit(len(self.categories)))
            .cast("double")
            .alias(name, metadata=metadata)
        )

    def indicators(self, element_type: str = "int") -> Column:
        """Return the category as a one-hot array, or all zeros for an unseen category.

        The result is a cheap slice of a constant array with a single 1 in the middle.
        """
        width = len(self.categories)
        template = array_literal([*[0] * width, 1, *[0] * width], element_type)
        return F.slice(template, width + 2 - self._position(), width)

    def _position(self) -> Column:
        """Return the 1-based category position, or 0 for an unseen category."""
        value = F.coalesce(
            F.col(quoted(self.name)).cast("string"), F.lit(self.most_frequent or "")
        )
        return F.array_position(array_literal(self.categories, "string"), value).cast(
            "int"
        )


def fit_numeric(rows: DataFrame, names: Sequence[str]) -> list[NumericFeature]:
    """Fit imputation and scaling for the given columns, skipping all-null ones."""
    moments = compute_column_moments(rows, names)
    medians = compute_exact_quantiles(rows, moments, [0.5])
    return [
        NumericFeature.of_moments(name, moments[name], median)
        for name, (median,) in medians.items()
    ]


def fit_categorical(
    rows: DataFrame, name: str, max_categories: int = MAX_CATEGORIES
) -> CategoricalFeature:
    """Fit a column's categories. Raise rather than truncate if there are more than ``max_categories``."""
    values_df = rows.select(F.col(quoted(name)).cast("string").alias("value"))
    counts = dict(value_counts(values_df, "value").limit(max_categories + 1).collect())
    if len(counts) > max_categories:
        raise UnusableDataError(
            f"Column {name} has more than {max_categories} categories; exclude it or raise max_categories"
        )
    categories = sorted(counts)
    return CategoricalFeature(
        name, max(categories, key=counts.get, default=None), categories
    )


def most_frequent(rows: DataFrame, name: str) -> str | None:
    """Return the mode of a column of any cardinality, breaking ties by the smallest value."""
    top_row = (
        value_counts(rows, name).orderBy(F.desc("row_count"), quoted(name)).first()
    )
    return top_row[0] if top_row else None


@dataclass(frozen=True)
class Preprocessing:
    """Fitted transform from a row to a feature vector: numeric features first, then one-hot indicators."""

    numeric: Sequence[NumericFeature]
    categorical: Sequence[CategoricalFeature]
    dropped: Sequence[str]

    @classmethod
    def fit(
        cls, rows: DataFrame, names: Sequence[str], max_categories: int = MAX_CATEGORIES
    ) -> "Preprocessing":
        """Fit each given column as numeric or categorical based on its type. All-null columns are dropped."""
        numeric_cols = set(get_numeric_columns(rows.schema))
        numeric, *categorical = run_concurrently(
            rows.sparkSession,
            partial(
                fit_numeric, rows, [name for name in names if name in numeric_cols]
            ),
            *[
                partial(fit_categorical, rows, name, max_categories)
                for name in names
                if name not in numeric_cols
            ],
        )
        categorical = [feature for feature in categorical if feature.categories]
        fitted_cols = {feature.name for feature in (*numeric, *categorical)}
        dropped = [name for name in names if name not in fitted_cols]
        if dropped:
            log.warning(
                "Dropped features without any training value: %s", ", ".join(dropped)
            )
        return cls(numeric, categorical, dropped)

    @classmethod
    def from_dict(cls, data: Mapping) -> "Preprocessing":
        """Deserialize the output of ``to_dict``."""
        return cls(
            [NumericFeature(**feature) for feature in data["numeric"]],
            [CategoricalFeature(**feature) for feature in data["categorical"]],
            data["dropped"],
        )

    def to_dict(self) -> dict:
        """Return the fitted state and each vector element's source column as a JSON-serializable dict."""
        return {**asdict(self), "element_sources": self.element_sources}

    @property
    def element_sources(self) -> list[str]:
        """The source column of each feature vector element."""
        indicator_sources = [
            feature.name for feature in self.categorical for _ in feature.categories
        ]
        return [feature.name for feature in self.numeric] + indicator_sources

    def vector(self) -> Column:
        """Return the row's features as an array of non-null doubles."""
        numeric_array = F.array(
            *[feature.standardized() for feature in self.numeric]
        ).cast("array<double>")
        return F.concat(
            numeric_array,
            *[feature.indicators("double") for feature in self.categorical],
        )

    @property
    def model_width(self) -> int:
        """The model's input vector size. Spark ML rejects empty vectors, so those are padded with a single zero."""
        return max(1, len(self.element_sources))

    def with_vector(self, rows: DataFrame) -> DataFrame:
        """Append the values of ``vector`` as the Spark ML vector ``VECTOR_COLUMN``, keeping indicators sparse."""
        values = (
            [feature.standardized() for feature in self.numeric]
            if self.element_sources
            else [F.lit(0.0)]
        )
        numeric = {f"_number_{i}": value for i, value in enumerate(values)}
        indexes = {f"_index_{i}": feature for i, feature in enumerate(self.categorical)}
        indicator_cols = [f"{name}_indicators" for name in indexes]
        df = rows.withColumns(numeric).select(
            "*", *[feature.nominal(name) for name, feature in indexes.items()]
        )
        if indexes:
            df = (
                OneHotEncoder(inputCols=list(indexes), outputCols=indicator_cols)
                .fit(df)
                .transform(df)
            )
        assembled_df = VectorAssembler(
            inputCols=[*numeric, *indicator_cols], outputCol=VECTOR_COLUMN
        ).transform(df)
        return assembled_df.drop(*numeric, *indexes, *indicator_cols)

    def without_scaling(self) -> "Preprocessing":
        """Return a copy that imputes and encodes but leaves numeric features unscaled."""
        return replace(
            self,
            numeric=[replace(feature, mean=0.0, scale=1.0) for feature in self.numeric],
        )
