"""Single-pass approximate statistics, using sketches whose size does not depend on the data.

Every task builds its own sketches. A large scan has hundreds of thousands of tasks, so sketches
are merged in two stages and no reducer receives more than a small fraction of them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epitherm.functions.values import select_as_doubles, quoted
from epitherm.operators.profile import aggregate_per_column

# A KLL sketch of this size has a normalized rank error below 0.04 % with 99 % confidence.
KLL_SIZE = 8192

# HyperLogLog with 2**15 registers has a standard error below 0.6 %.
HLL_REGISTER_BITS = 15

MERGE_GROUPS = 512


def _merge_group_id() -> Column:
    return (F.spark_partition_id() % MERGE_GROUPS).alias("merge_group")


def _partial_distribution_agg(name: str) -> Column:
    col = quoted(name)
    return F.expr(
        f"named_struct('size', count({col}), 'low', min({col}), 'high', max({col}),"
        f" 'sketch', kll_sketch_agg_double({col}, {KLL_SIZE}))"
    ).alias(name)


def _merge_distribution_aggs(name: str) -> list[Column]:
    col = quoted(name)
    quartiles_sql = f"kll_sketch_get_quantile_double(kll_merge_agg_double({col}.sketch), array(0.25D, 0.5D, 0.75D))"
    return [
        F.expr(f"coalesce(sum({col}.size), 0) AS value_count"),
        F.expr(f"min({col}.low) AS minimum"),
        F.expr(f"IF(sum({col}.size) > 0, {quartiles_sql}, NULL) AS quartiles"),
        F.expr(f"max({col}.high) AS maximum"),
    ]


def _unpack_quartiles(summary_df: DataFrame, key: str) -> DataFrame:
    return summary_df.selectExpr(
        key,
        "value_count",
        "minimum",
        "quartiles[0] AS q25",
        "quartiles[1] AS q50",
        "quartiles[2] AS q75",
        "maximum",
    )


def compute_column_quartiles(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the exact count, min and max, and approximate quartiles, of each given column."""
    partial_df = (
        select_as_doubles(df, columns)
        .groupBy(_merge_group_id())
        .agg(*map(_partial_distribution_agg, columns))
    )
    column_aggs = (
        [F.lit(name).alias("column_name"), *_merge_distribution_aggs(name)]
        for name in columns
    )
    return _unpack_quartiles(
        aggregate_per_column(partial_df, column_aggs), "column_name"
    )


def compute_group_quartiles(df: DataFrame, key: str, name: str) -> DataFrame:
    """Compute the exact count, min and max, and approximate quartiles, of one column grouped by ``key``."""
    values_df = df.select(key, F.col(name).cast("double"))
    partial_df = values_df.groupBy(key, _merge_group_id()).agg(
        _partial_distribution_agg(name)
    )
    return _unpack_quartiles(
        partial_df.groupBy(key).agg(*_merge_distribution_aggs(name)), key
    )


def estimate_distinct_counts(df: DataFrame) -> DataFrame:
    """Return each column's exact non-null count and approximate distinct count."""

    def build_partial_agg(name: str) -> Column:
        col = quoted(name)
        sketch_sql = f"hll_sketch_agg(IF({col} IS NULL, NULL, xxhash64({col})), {HLL_REGISTER_BITS})"
        return F.expr(
            f"named_struct('size', count({col}), 'sketch', {sketch_sql})"
        ).alias(name)

    def build_merge_aggs(name: str) -> list[Column]:
        return [
            F.lit(name).alias("column_name"),
            F.expr(f"coalesce(sum({quoted(name)}.size), 0) AS value_count"),
            F.expr(
                f"hll_sketch_estimate(hll_union_agg({quoted(name)}.sketch)) AS distinct_estimate"
            ),
        ]

    partial_df = df.groupBy(_merge_group_id()).agg(*map(build_partial_agg, df.columns))
    return aggregate_per_column(partial_df, map(build_merge_aggs, df.columns))


def impute_with_approximate_medians(
    df: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Impute nulls in the given columns with approximate medians, and add each row's original null count.

    The medians are collected before imputation, so a retried task uses the same values.
    """
    medians = dict(
        compute_column_quartiles(df, columns).select("column_name", "q50").collect()
    )
    imputed = [
        F.coalesce(F.col(quoted(name)).cast("double"), F.lit(medians[name])).alias(name)
        for name in columns
    ]
    null_count_sql = " + ".join(
        f"CAST({quoted(name)} IS NULL AS INT)" for name in columns
    )
    return df.select(key, *imputed, F.expr(null_count_sql).alias("gap_count"))
