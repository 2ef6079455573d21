"""Operations that depend on a global ordering, computed over range partitions rather than in a single task."""

import math
from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epitherm.functions.values import array_literal, select_as_doubles, running_total
from epitherm.session import get_parallel_task_count
from epitherm.storage import checkpoint

# monotonically_increasing_id stores the row position in these low bits and the partition ID above them.
_POSITION_BITS = 33

SLICES_PER_TASK = 4
MAX_SLICES = 20_000


def add_row_numbers(
    df: DataFrame, name: str, materialize: Callable[[DataFrame], DataFrame] = checkpoint
) -> DataFrame:
    """Add consecutive 1-based row numbers in the current row order, e.g. after ``orderBy``.

    The DataFrame is materialized to keep its partitioning stable; only one count per partition is collected.
    """
    indexed_df = materialize(df.withColumn(name, F.monotonically_increasing_id()))
    partition_id = F.shiftright(name, _POSITION_BITS).cast("int")
    sizes = dict(indexed_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=1
    )
    position = F.col(name).bitwiseAND((1 << _POSITION_BITS) - 1)
    return indexed_df.withColumn(
        name, array_literal(list(offsets), "bigint")[partition_id] + position
    )


def _assign_quantile_slices(
    df: DataFrame, features: Sequence[str], label_col: str
) -> DataFrame:
    """Unpivot to one row per non-null value with its ``feature``, ``label`` and ``slice``; slices follow value order.

    Approximate quantiles are the boundaries. Each gets its own odd-numbered slice, which isolates
    heavily repeated values and keeps the even-numbered slices between them roughly equal in size.
    """
    names = [f"value_{i}" for i in range(len(features))]
    values_df = select_as_doubles(df, [*features, label_col]).toDF(*names, "label")
    num_buckets = min(
        SLICES_PER_TASK * get_parallel_task_count(df.sparkSession), MAX_SLICES
    )
    quantiles = values_df.approxQuantile(
        names, [i / num_buckets for i in range(1, num_buckets)], 0.5 / num_buckets
    )
    bounds = [
        sorted(set(feature_quantiles)) or [0.0] for feature_quantiles in quantiles
    ]
    splits = [[-math.inf, *feature_bounds, math.inf] for feature_bounds in bounds]
    bucketizer = Bucketizer(
        splitsArray=splits,
        inputCols=names,
        outputCols=[f"{name}_gap" for name in names],
    )
    structs = F.array(
        *[
            F.struct(F.col(name).alias("value"), F.expr(f"int({name}_gap) AS gap"))
            for name in names
        ]
    )
    long_df = bucketizer.transform(values_df).select(
        "label", F.posexplode(structs).alias("feature", "cell")
    )
    long_df = long_df.selectExpr("feature", "bigint(label) AS label", "cell.*").filter(
        "value IS NOT NULL"
    )
    bound = F.get(
        array_literal(bounds, "array<double>")[F.col("feature")], F.col("gap") - 1
    )
    return long_df.withColumn(
        "slice", 2 * F.col("gap") - F.col("value").eqNullSafe(bound).cast("int")
    ).drop("gap")


def _count_wins_within_slices(counts_df: DataFrame) -> DataFrame:
    cumulative_negatives = running_total("negatives", ["feature", "slice"], "value")
    return (
        counts_df.withColumn(
            "wins", F.col("positives") * (cumulative_negatives - F.col("negatives") / 2)
        )
        .groupBy("feature", "slice")
        .agg(
            *[F.sum(name).alias(name) for name in ("positives", "negatives", "wins")],
            F.expr("min(IF(positives > 0, value, NULL)) AS positive_low"),
            F.expr("max(IF(positives > 0, value, NULL)) AS positive_high"),
            F.expr("min(IF(negatives > 0, value, NULL)) AS negative_low"),
            F.expr("max(IF(negatives > 0, value, NULL)) AS negative_high"),
        )
    )


def compute_feature_auc(
    df: DataFrame, features: Sequence[str], label_col: str
) -> DataFrame:
    """Compute each feature's exact univariate ROC AUC against a 0/1 label.

    ``auc`` is the fraction of (positive, negative) pairs in which the positive has the larger value
    (a win), with ties counting half; ``leaks`` flags perfect class separation. Pairs are never
    materialized: wins are counted within quantile slices and then across them. Boundary values
    are aggregated map-side, and the remaining values are shuffled once, by slice.
    """
    sliced_df = _assign_quantile_slices(df, features, label_col)
    aggs = [F.expr("sum(label) AS positives"), F.expr("sum(1 - label) AS negatives")]
    boundary_df = (
        sliced_df.filter("slice % 2 = 1")
        .groupBy("feature", "slice")
        .agg(F.max("value").alias("value"), *aggs)
    )
    interior = (
        sliced_df.filter("slice % 2 = 0")
        .repartition("feature", "slice")
        .groupBy("feature", "slice", "value")
    )
    slice_stats_df = _count_wins_within_slices(boundary_df).union(
        _count_wins_within_slices(interior.agg(*aggs))
    )
    preceding_negatives = running_total("negatives", ["feature"], "slice") - F.col(
        "negatives"
    )
    totals_df = (
        slice_stats_df.withColumn(
            "wins",
            F.col("wins") + F.col("positives").cast("double") * preceding_negatives,
        )
        .groupBy(F.col("feature").alias("position"))
        .agg(
            F.expr("sum(positives + negatives) AS value_count"),
            F.expr(
                "try_divide(sum(wins), CAST(sum(positives) AS DOUBLE) * sum(negatives)) AS auc"
            ),
            F.expr(
                "min(positive_low) > max(negative_high) OR min(negative_low) > max(positive_high) AS leaks"
            ),
        )
    )
    features_df = df.sparkSession.tvf.posexplode(
        array_literal(features, "string")
    ).toDF("position", "feature")
    return features_df.join(F.broadcast(totals_df), "position", "left").selectExpr(
        "feature",
        "coalesce(value_count, 0) AS value_count",
        "auc",
        "coalesce(leaks, false) AS leaks",
    )
