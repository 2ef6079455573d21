"""Test nearest-cell matching and lookup joins on both the broadcast and large-input code paths."""

import random

import pytest
from pyspark.sql import functions as F

from epitherm.functions.values import create_local_df
from epitherm.operators import joins
from epitherm.operators.joins import lookup_join, salted_join
from epitherm.operators.nearest import MAX_AXIS_BREAKPOINTS, GridAxes
from tests.support import assert_same_rows, get_physical_plan

CELLS_SCHEMA = "latitude double, longitude double"
POINTS_SCHEMA = "id int, lat double, lon double"


@pytest.mark.parametrize("max_posts", [MAX_AXIS_BREAKPOINTS, 8])
def test_nearest_cell_matches_brute_force_search(spark, max_posts):
    rng = random.Random(1)
    latitudes = sorted(rng.uniform(-60, 60) for _ in range(40))
    longitudes = [step / 10 for step in range(-12, 13)]
    grid_df = create_local_df(
        spark, [(lat, lon) for lat in latitudes for lon in longitudes], CELLS_SCHEMA
    )

    def make_test_coordinates(axis: list[float]) -> list[float]:
        midpoints = [(low + high) / 2 for low, high in zip(axis, axis[1:])]
        return [
            *axis,
            *midpoints,
            *(rng.uniform(axis[0] - 1, axis[-1] + 1) for _ in range(40)),
        ]

    def find_nearest(axis: list[float], x: float) -> float:
        return min(axis, key=lambda value: (abs(value - x), -value))

    lats, lons = (
        rng.choices(make_test_coordinates(axis), k=500)
        for axis in (latitudes, longitudes)
    )
    points = list(zip(range(500), lats, lons))
    expected = [
        (
            (
                n,
                lat,
                lon,
                True,
                find_nearest(latitudes, lat),
                find_nearest(longitudes, lon),
            )
            if latitudes[0] <= lat <= latitudes[-1]
            and longitudes[0] <= lon <= longitudes[-1]
            else (n, lat, lon, False, None, None)
        )
        for n, lat, lon in points
    ]
    axes = GridAxes.of_grid(grid_df, max_posts)
    assert len(axes.latitude.posts) <= max_posts
    assert_same_rows(
        axes.locate(create_local_df(spark, points, POINTS_SCHEMA)), expected
    )


def test_ties_resolve_to_larger_value_and_single_value_axis_is_supported(spark):
    axes = GridAxes.of_grid(
        create_local_df(spark, [(2.0, 7.0), (1.0, 7.0), (0.0, 7.0)], CELLS_SCHEMA)
    )
    points_df = create_local_df(
        spark,
        [(1, 0.5, 7.0), (2, 1.5, 7.0), (3, 1.49, 7.0), (4, 1.0, 7.1), (5, None, 7.0)],
        POINTS_SCHEMA,
    )
    assert_same_rows(
        axes.cells_of(points_df, "id"), [(1, 1.0, 7.0), (2, 2.0, 7.0), (3, 1.0, 7.0)]
    )


@pytest.fixture
def facts(spark):
    """Return a skewed fact table: a third of the rows have key 0 and another third have a null key."""
    return spark.range(3000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 50 END AS key"
    )


@pytest.fixture
def lookup(spark):
    return create_local_df(
        spark,
        [(None, "none"), *((key, f"v{key}") for key in range(40))],
        "key bigint, value string",
    )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_matches_broadcast_join(facts, lookup, how):
    assert_same_rows(
        salted_join(facts, lookup, ["key"], how, 100),
        lookup_join(facts, lookup, ["key"], 41, how),
    )


def test_salting_spreads_hot_key_across_partitions(facts, lookup, settings):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    settings("spark.sql.adaptive.enabled", "false")
    joined_df = salted_join(facts, lookup, ["key"], "left", 20).withColumn(
        "task", F.spark_partition_id()
    )
    partition_counts = joined_df.filter("key = 0").groupBy("task").count().collect()
    assert max(row["count"] for row in partition_counts) < 400


def test_only_small_lookup_is_broadcast(facts, lookup, settings):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert "SortMergeJoin" not in get_physical_plan(
        lookup_join(facts, lookup, ["key"], joins.MAX_BROADCAST_ROWS)
    )
    assert "SortMergeJoin" in get_physical_plan(
        lookup_join(facts, lookup, ["key"], joins.MAX_BROADCAST_ROWS + 1)
    )
