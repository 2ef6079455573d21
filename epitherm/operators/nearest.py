"""Nearest grid cell lookup for any number of points.

The nearest latitude and the nearest longitude are found separately, by binary search on the grid
axes. This avoids a cross join of points and cells: snapped points can be equi-joined to the grid.
"""

from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epitherm.columns import CELL_KEYS
from epitherm.functions.values import array_literal
from epitherm.operators.joins import salted_join
from epitherm.storage import checkpoint

# Maximum number of axis values to embed in a query plan. A global 0.02-degree grid has 27,000.
MAX_AXIS_BREAKPOINTS = 30_000


@dataclass(frozen=True)
class Axis:
    """The distinct coordinates of the grid along one dimension.

    ``posts`` holds the breakpoints: ascending axis values, including both endpoints. Normally these
    are the whole axis. For a very long axis they are evenly spaced quantiles, and ``values`` holds
    the full axis.
    """

    posts: tuple[float, ...]
    values: DataFrame | None = None

    def covers(self, coordinate: Column) -> Column:
        """Check whether the coordinate lies within the axis bounds, inclusive."""
        return (
            coordinate.between(self.posts[0], self.posts[-1])
            if self.posts
            else F.lit(False)
        )

    def snap(self, points: DataFrame, name: str) -> DataFrame:
        """Snap column ``name``, which must be in bounds or null, to the nearest axis value; ties round up."""
        if not self.posts:
            return points
        breakpoints = array_literal(self.posts, "double")
        bucket = F.col("_gap")
        bucketed = self._with_gap(points, name)
        candidates = F.array(F.get(breakpoints, bucket - 1), F.get(breakpoints, bucket))
        if self.values is not None:
            lookup = (
                self._with_gap(self.values, "value")
                .groupBy("_gap")
                .agg(F.collect_list("value").alias("_inner"))
            )
            bucketed = salted_join(bucketed, lookup, ["_gap"], "left")
            candidates = F.concat(candidates, F.col("_inner"))

        # The maximum (-distance, value) struct is the nearest candidate, with ties going to the larger value.
        ranked = F.transform(
            F.array_compact(candidates),
            lambda value: F.struct(-F.abs(value - F.col(name)), value.alias("value")),
        )
        return bucketed.withColumn(name, F.array_max(ranked)["value"]).drop(
            "_gap", "_inner"
        )

    def _with_gap(self, df: DataFrame, name: str) -> DataFrame:
        """Add the bucket index ``_gap``: the number of breakpoints at or below column ``name``."""
        bucketizer = Bucketizer(
            splits=[-float("inf"), *self.posts, float("inf")],
            inputCol=name,
            outputCol="_bucket",
        )
        return (
            bucketizer.transform(df)
            .withColumn("_gap", F.col("_bucket").cast("int"))
            .drop("_bucket")
        )


@dataclass(frozen=True)
class GridAxes:
    """Both axes of a grid. They may be unevenly spaced; longitudes do not wrap."""

    latitude: Axis
    longitude: Axis

    @classmethod
    def of_grid(
        cls, grid: DataFrame, max_breakpoints: int = MAX_AXIS_BREAKPOINTS
    ) -> "GridAxes":
        """Build the axes from the two coordinate columns of a grid, ignoring the readings."""
        return cls.of_values(distinct_axis_values(grid), max_breakpoints)

    @classmethod
    def of_values(
        cls, values: DataFrame, max_breakpoints: int = MAX_AXIS_BREAKPOINTS
    ) -> "GridAxes":
        """Build the axes from the output of ``distinct_axis_values``."""
        rows = values.limit(max_breakpoints + 1).collect()
        if len(rows) <= max_breakpoints:
            return cls(
                *(
                    Axis(tuple(sorted(row.value for row in rows if row.axis == axis)))
                    for axis in (0, 1)
                )
            )
        values = checkpoint(values)
        return cls(
            *(
                _build_large_axis(
                    values.filter(F.col("axis") == axis), max_breakpoints // 2
                )
                for axis in (0, 1)
            )
        )

    @property
    def min_cell_count(self) -> int:
        """A lower bound on the number of cells the axes span."""
        return len(self.latitude.posts) * len(self.longitude.posts)

    def covers(self) -> Column:
        """Check whether ``lat`` and ``lon`` lie within the grid; false if either is null."""
        return F.coalesce(
            self.latitude.covers(F.col("lat")) & self.longitude.covers(F.col("lon")),
            F.lit(False),
        )

    def locate(self, points: DataFrame) -> DataFrame:
        """Add ``inside_grid`` and the nearest cell (null outside the grid) to points with ``lat`` and ``lon``."""
        in_bounds = self.covers()
        located = points.select(
            "*",
            in_bounds.alias("inside_grid"),
            F.when(in_bounds, F.col("lat").cast("double")).alias("latitude"),
            F.when(in_bounds, F.col("lon").cast("double")).alias("longitude"),
        )
        return self.longitude.snap(self.latitude.snap(located, "latitude"), "longitude")

    def cells_of(self, points: DataFrame, *columns: str) -> DataFrame:
        """Return ``columns`` and the nearest cell for each point inside the grid."""
        return self.locate(points.filter(self.covers())).select(*columns, *CELL_KEYS)


def distinct_axis_values(cells: DataFrame) -> DataFrame:
    """Find the distinct coordinates in one pass; ``axis`` is 0 for latitudes and 1 for longitudes."""
    values = cells.select(F.posexplode(F.array(*CELL_KEYS)).alias("axis", "value"))
    return values.filter("value IS NOT NULL AND NOT isnan(value)").distinct()


def _build_large_axis(values: DataFrame, num_buckets: int) -> Axis:
    probabilities = array_literal(
        [step / num_buckets for step in range(num_buckets + 1)], "double"
    )
    low, high, breakpoints = values.agg(
        F.min("value"),
        F.max("value"),
        F.percentile_approx("value", probabilities, 4 * num_buckets),
    ).first()
    return Axis(tuple(sorted({low, high, *breakpoints})), values)
