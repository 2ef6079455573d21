"""Exact medians for any number of groups of any size.

Uses the histogram search from ``order_statistics``, but keeps the brackets in a DataFrame with one
row per group, because there may be too many groups to collect. Windows run over a group's histogram
rather than its values, so a skewed group with a third of all rows costs no more than any other.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epitherm.functions.values import running_total
from epitherm.operators.joins import lookup_join
from epitherm.operators.order_statistics import SLOTS
from epitherm.storage import checkpoint

# The first histogram uses log-scale bins, a fixed number per doubling, so it needs no bounds.
_LOG_BIN_SQL = "signum(value) * rint(log2(1 + abs(value)) * 4)"


def compute_grouped_medians(
    df: DataFrame, keys: Sequence[str], column: str, num_bins: int = SLOTS
) -> DataFrame:
    """Compute the ``median`` of ``column`` for each group with non-null values; even counts use the midpoint."""
    values = df.select(*keys, F.col(column).cast("double").alias("value")).filter(
        "value IS NOT NULL"
    )
    histogram = _build_histogram(values, keys, _LOG_BIN_SQL).withColumns(
        {"below": F.lit(0), "total": F.sum("size").over(Window.partitionBy(*keys))}
    )
    refined_bin_sql = f"IF(size <= {num_bins}, value, rint((value - low) / (high - low) * {num_bins}))"
    resolved = []
    while True:
        brackets = checkpoint(_find_median_bracket(histogram, keys))
        resolved.append(brackets.filter("settled"))
        pending = brackets.filter("NOT settled")
        group_count, max_bracket_size = pending.agg(F.count("*"), F.max("size")).first()
        if not group_count:
            break
        candidates = lookup_join(values, pending, keys, group_count, "inner").filter(
            "value >= low AND value <= high"
        )
        histogram = _build_histogram(
            candidates, [*keys, "below", "total"], refined_bin_sql
        )
        if max_bracket_size <= num_bins:
            # Every distinct value now has its own bin, so this pass resolves all groups.
            resolved.append(_find_median_bracket(histogram, keys))
            break
    median_brackets = reduce(DataFrame.unionByName, resolved)
    return median_brackets.selectExpr(
        *keys, "IF(low = high, low, low / 2 + high / 2) AS median"
    )


def _build_histogram(values: DataFrame, keys: Sequence[str], bin_sql: str) -> DataFrame:
    return values.groupBy(*keys, F.expr(bin_sql).alias("slot")).agg(
        F.count("*").alias("size"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )


def _find_median_bracket(histogram: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Reduce each group's histogram to the range that contains its two middle values.

    If they fall in different bins, they are the maximum of the first and the minimum of the second.
    A bracket is ``settled`` when its bounds are the middle values themselves.
    """
    cumulative_count = running_total("size", keys, "slot")
    median_bins = histogram.withColumn(
        "below", F.col("below") + cumulative_count - F.col("size")
    ).filter("below <= total DIV 2 AND below + size > (total - 1) DIV 2")
    return median_bins.groupBy(*keys).agg(
        F.expr("least(max(low), min(high)) AS low"),
        F.expr("greatest(max(low), min(high)) AS high"),
        F.expr("count(*) = 2 OR max(low) = min(high) AS settled"),
        *[F.min(name).alias(name) for name in ("size", "below", "total")],
    )
