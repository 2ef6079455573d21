"""Exact column profiles. Each profile shares its scans across all columns."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    FloatType,
    IntegralType,
    StructField,
)

from epitherm.functions.values import (
    array_literal,
    select_as_doubles,
    get_numeric_columns,
    quoted,
    create_local_df,
)
from epitherm.operators.order_statistics import (
    Moments,
    compute_column_moments,
    compute_exact_quantiles,
)
from epitherm.operators.ranking import add_row_numbers

QUARTILES = (0.25, 0.5, 0.75)


def aggregate_per_column(
    df: DataFrame, column_aggs: Iterable[Sequence[Column]]
) -> DataFrame:
    """Compute one list of named aggregates per column in a single pass, and return each as a row."""
    return df.agg(
        F.array(*[F.struct(*aggs) for aggs in column_aggs]).alias("all")
    ).select(F.inline("all"))


def profile_schema(df: DataFrame) -> DataFrame:
    """Return each column's ordinal, type, numeric flag and non-null count, along with the row count."""
    numeric_cols = set(get_numeric_columns(df.schema))
    counts_sql = ", ".join(f"count({quoted(name)})" for name in df.columns)
    counts_df = df.selectExpr("count(*) AS row_count", f"array({counts_sql}) AS counts")
    position = F.col("position")
    return counts_df.select(
        "row_count", F.posexplode("counts").alias("position", "non_null_count")
    ).select(
        array_literal(df.columns, "string")[position].alias("column_name"),
        (position + 1).alias("ordinal"),
        array_literal([data_type for _, data_type in df.dtypes], "string")[
            position
        ].alias("data_type"),
        array_literal([name in numeric_cols for name in df.columns], "boolean")[
            position
        ].alias("is_numeric"),
        "row_count",
        "non_null_count",
    )


def summarize_numeric_columns(
    df: DataFrame, moments: Mapping[str, Moments]
) -> DataFrame:
    """Return count, mean, sample standard deviation, min, max and exact quartiles for each column in ``moments``."""
    quartiles = compute_exact_quantiles(df, moments, QUARTILES)
    return create_local_df(
        df.sparkSession,
        [
            (
                name,
                m.count,
                m.mean,
                m.sample_std,
                m.minimum,
                *quartiles.get(name, [None] * 3),
                m.maximum,
            )
            for name, m in moments.items()
        ],
        "column_name string, value_count bigint, mean double, std double, minimum double,"
        " q25 double, q50 double, q75 double, maximum double",
    )


def compute_class_distribution(df: DataFrame, name: str) -> DataFrame:
    """Return ``row_count``, ``total_rows`` and ``share`` for each class present in a 0/1 column."""
    counts_df = df.selectExpr(
        "count(*) AS total_rows",
        f"array(count(*) - sum({quoted(name)}), sum({quoted(name)})) AS counts",
    )
    classes_df = counts_df.select(
        F.posexplode("counts").alias(name, "row_count"), "total_rows"
    ).filter("row_count > 0")
    return classes_df.withColumn("share", F.expr("row_count / total_rows"))


def value_counts(df: DataFrame, name: str) -> DataFrame:
    """Return the ``row_count`` of each non-null value in a column."""
    value = F.col(quoted(name))
    return (
        df.filter(value.isNotNull()).groupBy(value).agg(F.count("*").alias("row_count"))
    )


def build_frequency_table(df: DataFrame, name: str) -> DataFrame:
    """Return value counts with their share, ranked by descending count and then ascending value."""
    ranked_df = add_row_numbers(
        value_counts(df, name).orderBy(F.desc("row_count"), quoted(name)), "count_rank"
    )
    total = ranked_df.agg(F.sum("row_count")).scalar()
    return ranked_df.select(
        quoted(name),
        "row_count",
        (F.col("row_count") / total).alias("share"),
        F.col("count_rank").cast("int"),
    )


def profile_feature_roles(df: DataFrame) -> DataFrame:
    """Return each column's feature role, exact distinct count and encoded width."""
    stack_args = ", ".join(
        f"{position}, {_typed_value_sql(field)}"
        for position, field in enumerate(df.schema)
    )
    counts_df = (
        df.selectExpr(
            f"stack({len(df.columns)}, {stack_args}) AS (position, whole, fraction, text)"
        )
        .filter("whole IS NOT NULL OR fraction IS NOT NULL OR text IS NOT NULL")
        .distinct()
        .groupBy("position")
        .count()
    )
    numeric_cols = set(get_numeric_columns(df.schema))
    roles_df = create_local_df(
        df.sparkSession,
        [
            (index, name, "numeric" if name in numeric_cols else "categorical")
            for index, name in enumerate(df.columns)
        ],
        "position int, column_name string, feature_role string",
    )
    return roles_df.join(F.broadcast(counts_df), "position", "left").selectExpr(
        "column_name",
        "feature_role",
        "coalesce(count, 0) AS distinct_count",
        "CASE WHEN count IS NULL THEN 0 WHEN feature_role = 'numeric' THEN 1 ELSE count END AS encoded_width",
    )


def _typed_value_sql(field: StructField) -> str:
    """Build SQL for a (bigint, double, string) triple, populating only the slot that holds the value losslessly."""
    if isinstance(field.dataType, (IntegralType, BooleanType)):
        dtype = "BIGINT"
    else:
        dtype = (
            "DOUBLE"
            if isinstance(field.dataType, (DoubleType, FloatType))
            else "STRING"
        )
    return ", ".join(
        f"CAST({quoted(field.name) if slot == dtype else 'NULL'} AS {slot})"
        for slot in ("BIGINT", "DOUBLE", "STRING")
    )


def compute_feature_drift(
    train_df: DataFrame, requests_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compare each feature's null rate, mean and standard deviation, and count requests outside the training range."""
    train_moments = compute_column_moments(train_df, features)

    def double_lit(value: float | None) -> Column:
        return F.lit(value).cast("double")

    def build_drift_aggs(name: str) -> list[Column]:
        stats = train_moments[name]
        col = F.col(quoted(name))
        train_count = stats.missing + stats.count
        return [
            F.lit(name).alias("feature"),
            double_lit(stats.missing / train_count if train_count else None).alias(
                "train_missing_share"
            ),
            F.avg(col.isNull().cast("int")).alias("request_missing_share"),
            double_lit(stats.mean).alias("train_mean"),
            F.avg(col).alias("request_mean"),
            double_lit(stats.population_std).alias("train_std"),
            F.stddev_pop(col).alias("request_std"),
            F.count_if(
                ~col.between(double_lit(stats.minimum), double_lit(stats.maximum))
            ).alias("out_of_range_count"),
        ]

    return aggregate_per_column(
        select_as_doubles(requests_df, features), map(build_drift_aggs, features)
    )
