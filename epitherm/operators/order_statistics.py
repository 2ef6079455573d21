"""Exact medians and quantiles without sorting a column or collecting it in a single task.

Spark's exact ``percentile`` sends all distinct values of a group to one reducer. This module locates
a rank with histograms instead: count the values in a few thousand bins, select the bin that contains
the rank, and repeat within it. Each pass is a scan with a small, pre-aggregated shuffle and
narrows the range several thousandfold, so two to four passes suffice for any realistic column.
"""

import math
import sys
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epitherm.functions.values import select_as_doubles, to_sql_literal, quoted

SLOTS = 4096

# A bracket with few values yields few non-empty bins, so it can use a much finer resolution.
NUM_FINE_BINS = 2**40


@dataclass(frozen=True)
class Moments:
    """Summary statistics of a numeric column; the last four fields are None if it has no non-null values."""

    missing: int
    count: int
    mean: float | None
    variance: float | None
    minimum: float | None
    maximum: float | None

    @property
    def population_std(self) -> float | None:
        """The standard deviation with divisor n."""
        return math.sqrt(self.variance) if self.count else None

    @property
    def sample_std(self) -> float | None:
        """The standard deviation with divisor n - 1."""
        return (
            math.sqrt(self.variance * self.count / (self.count - 1))
            if self.count > 1
            else None
        )


@dataclass(frozen=True)
class Bracket:
    """A range of a column that contains ``size`` values and is preceded by ``below`` smaller values."""

    column: str
    low: float | int
    high: float | int
    size: int
    below: int = 0

    def value_at(self, rank: int) -> float | int | None:
        """Return the value at ``rank`` if the bracket's bounds determine it, otherwise None."""
        if rank == self.below or self.low == self.high:
            return self.low
        return self.high if rank == self.below + self.size - 1 else None

    def member_sql(self) -> str:
        """Build SQL that returns the column's value if it lies in the bracket, otherwise null."""
        name = quoted(self.column)
        return f"IF({name} >= {to_sql_literal(self.low)} AND {name} <= {to_sql_literal(self.high)}, {name}, NULL)"

    def slot_sql(self) -> str:
        """Build SQL for an integer bin index that increases with ``value``.

        The two bounds fall in different bins, and at most about ``SLOTS`` bins are non-empty.
        """
        num_bins = NUM_FINE_BINS if self.size <= SLOTS else SLOTS
        if isinstance(self.low, int):
            width = to_sql_literal(max(1, (self.high - self.low) // num_bins))
            return f"value DIV {width} - {to_sql_literal(self.low)} DIV {width}"
        low = max(self.low, -sys.float_info.max)
        high = min(self.high, sys.float_info.max)
        scale = 1.0 if math.isfinite(high - low) else 0.5
        width = to_sql_literal(high * scale - low * scale or 1.0)
        fraction = f"(value * {to_sql_literal(scale)} - {to_sql_literal(low * scale)}) / {width}"
        return f"floor(least(greatest({fraction}, -1D), 2D) * {num_bins})"


def compute_column_moments(df: DataFrame, names: Sequence[str]) -> dict[str, Moments]:
    """Compute the moments of all named columns in one scan."""
    if not names:
        return {}
    values_sql = ", ".join(f"CAST({quoted(name)} AS DOUBLE)" for name in names)
    summaries = (
        df.selectExpr(f"posexplode(array({values_sql})) AS (position, value)")
        .groupBy("position")
        .agg(
            F.count("*"),
            F.count("value"),
            F.avg("value"),
            F.var_pop("value"),
            F.min("value"),
            F.max("value"),
        )
    )
    moments = dict.fromkeys(names, Moments(0, 0, None, None, None, None))
    for position, row_count, count, mean, variance, low, high in summaries.collect():
        if count and low == high:
            # Long sums accumulate floating-point error, and a constant column must centre to exactly 0.
            mean, variance = low, 0.0
        moments[names[position]] = Moments(
            row_count - count, count, mean, variance, low, high
        )
    return moments


def find_values_at_ranks(
    df: DataFrame, targets: Mapping[Bracket, Iterable[int]]
) -> dict[tuple[str, int], float | int]:
    """Return the values at the zero-based ranks in ``targets``, keyed by column and rank.

    Each bracket must span a whole column. The columns must be either all double or all bigint,
    and are processed together in each scan.
    """
    resolved = {}
    pending = [(bracket, rank) for bracket, ranks in targets.items() for rank in ranks]
    while True:
        unresolved = defaultdict(list)
        for bracket, rank in pending:
            value = bracket.value_at(rank)
            if value is None:
                unresolved[bracket].append(rank)
            else:
                resolved[bracket.column, rank] = value
        if not unresolved:
            return resolved
        pending = list(_narrow_brackets(df, unresolved))


def _narrow_brackets(
    df: DataFrame, unresolved: Mapping[Bracket, list[int]]
) -> Iterable[tuple[Bracket, int]]:
    """Run one histogram pass and narrow each rank's bracket to the bin that contains the rank."""
    values_sql = ", ".join(bracket.member_sql() for bracket in unresolved)
    bin_cases = " ".join(
        f"WHEN {index} THEN {bracket.slot_sql()}"
        for index, bracket in enumerate(unresolved)
    )
    # A single integer key encoding bracket and bin hashes twice as fast as two keys.
    histograms = (
        df.selectExpr(f"posexplode(array({values_sql})) AS (bracket, value)")
        .filter("value IS NOT NULL")
        .groupBy(
            F.expr(f"CASE bracket {bin_cases} END * {len(unresolved)} + bracket").alias(
                "key"
            )
        )
        .agg(
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            F.count("*").alias("size"),
        )
        .toArrow()
        .sort_by("key")
    )
    keys, lows, highs, sizes = (
        histograms[name].to_numpy() for name in ("key", "low", "high", "size")
    )
    for index, (bracket, ranks) in enumerate(unresolved.items()):
        bin_indices = np.flatnonzero(keys % len(unresolved) == index)
        start_ranks = bracket.below + np.cumsum(sizes[bin_indices]) - sizes[bin_indices]
        for rank in ranks:
            offset = np.searchsorted(start_ranks, rank, side="right") - 1
            low, high, size = (
                column[bin_indices[offset]].item() for column in (lows, highs, sizes)
            )
            yield Bracket(
                bracket.column, low, high, size, start_ranks[offset].item()
            ), rank


def compute_exact_quantiles(
    df: DataFrame, moments: Mapping[str, Moments], probabilities: Sequence[float]
) -> dict[str, list[float]]:
    """Compute the quantiles of every column in ``moments`` that has non-null values.

    Quantile p lies at position p * (n - 1), interpolated linearly between its two neighbours.
    """
    positions = {
        name: [p * (m.count - 1) for p in probabilities]
        for name, m in moments.items()
        if m.count
    }
    targets = {
        Bracket(
            name, moments[name].minimum, moments[name].maximum, moments[name].count
        ): {
            round_fn(pos)
            for pos in column_positions
            for round_fn in (math.floor, math.ceil)
        }
        for name, column_positions in positions.items()
    }
    values = find_values_at_ranks(select_as_doubles(df, positions), targets)

    def interpolate(name: str, pos: float) -> float:
        lower = values[name, math.floor(pos)]
        upper = values[name, math.ceil(pos)]
        fraction = pos % 1
        return lower if lower == upper else (1 - fraction) * lower + fraction * upper

    return {
        name: [interpolate(name, pos) for pos in column_positions]
        for name, column_positions in positions.items()
    }
