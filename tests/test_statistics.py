"""Test order statistics, ranks, correlations and sketches against brute-force results."""

import numpy as np
import pandas as pd
import pytest

from epitherm.columns import MEASURE_COLUMNS
from epitherm.operators import order_statistics, sketches
from epitherm.operators.correlation import correlation_matrix
from epitherm.operators.grouped_median import compute_grouped_medians
from epitherm.operators.order_statistics import (
    Bracket,
    compute_column_moments,
    compute_exact_quantiles,
    find_values_at_ranks,
)
from epitherm.operators.profile import build_frequency_table
from epitherm.operators.ranking import compute_feature_auc
from epitherm.plans.exploration import (
    approx_column_cardinality,
    approx_numeric_quartiles,
)
from epitherm.plans.grid import approx_yearly_temperature_quartiles
from epitherm.plans.preparation import approx_median_imputation
from epitherm.sources.schemas import GRID, REPORTS, REQUESTS
from tests.support import assert_same_rows, from_pandas, read_pandas, to_tuples

RNG = np.random.default_rng(3)
SIZE = 2001

EDGE_CASE_COLUMNS = pd.DataFrame(
    {
        "normal": RNG.normal(size=SIZE),
        "ties": RNG.integers(0, 3, SIZE).astype(float),
        "outliers": np.r_[RNG.normal(size=SIZE - 2), -1e150, 1e150],
        "all magnitudes": RNG.choice([-1, 1], SIZE) * 10.0 ** RNG.uniform(-6, 6, SIZE),
        "neighbouring.doubles": 1 + RNG.integers(0, 40, SIZE) * np.finfo(float).eps,
        "mostly missing": np.where(np.arange(SIZE) < 4, np.arange(SIZE) + 1.0, np.nan),
        "zeros": RNG.choice([-0.0, 0.0, 5e-324], SIZE),
        "constant": np.full(SIZE, 0.1),
        "empty": np.full(SIZE, np.nan),
    }
)


@pytest.mark.parametrize("slots", [16, order_statistics.SLOTS])
def test_quantiles_are_exact(spark, monkeypatch, slots):
    monkeypatch.setattr(order_statistics, "SLOTS", slots)
    df = from_pandas(spark, EDGE_CASE_COLUMNS)
    probs = [0, 0.25, 0.333, 0.5, 0.75, 1]
    actual = compute_exact_quantiles(df, compute_column_moments(df, df.columns), probs)
    assert set(actual) == set(EDGE_CASE_COLUMNS) - {"empty"}
    for name, quantiles in actual.items():
        assert quantiles == pytest.approx(
            np.nanquantile(EDGE_CASE_COLUMNS[name], probs), rel=1e-12, abs=0
        ), name
    assert actual["mostly missing"][1::2] == [1.75, 2.5, 4]


def test_rank_lookup_preserves_int64_precision(spark, monkeypatch):
    monkeypatch.setattr(order_statistics, "SLOTS", 16)
    values = sorted([-(2**63), 2**63 - 1, *range(2**62, 2**62 + 100), *range(-50, 50)])
    df = from_pandas(spark, pd.DataFrame({"v": values}))
    actual = find_values_at_ranks(
        df, {Bracket("v", values[0], values[-1], len(values)): [0, 1, 51, 150, 201]}
    )
    assert actual == {("v", rank): values[rank] for rank in (0, 1, 51, 150, 201)}


@pytest.mark.parametrize("slots", [16, order_statistics.SLOTS])
def test_grouped_medians_are_exact(spark, slots):
    long_pdf = EDGE_CASE_COLUMNS.iloc[1:].melt(var_name="group")
    extra_pdf = pd.DataFrame(
        {
            "group": [None, None, "one", "far", "far"],
            "value": [1.0, 2.0, 7.0, -1e9, 3.0],
        }
    )
    pdf = pd.concat([long_pdf, extra_pdf])
    expected = (
        pdf.dropna(subset="value").groupby("group", dropna=False)["value"].median()
    )
    assert_same_rows(
        compute_grouped_medians(from_pandas(spark, pdf), ["group"], "value", slots),
        [
            (None if pd.isna(group) else group, median)
            for group, median in expected.items()
        ],
    )


def test_correlation_is_pairwise_and_stable_with_large_offsets(spark, settings):
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    base = RNG.normal(size=SIZE)
    pdf = pd.DataFrame({"a": base, "offset": 1e9 + base + RNG.normal(size=SIZE)})
    pdf["gaps"] = np.where(base > 0, base**2, np.nan)
    pdf["constant beside gaps"] = np.where(base > 0, 0.1, base)
    actual = correlation_matrix(
        from_pandas(spark, pdf).repartition(3), list(pdf)
    ).collect()
    expected = (pdf - pdf.iloc[np.argmax(base)]).corr()
    assert len(actual) == 16
    for a, b, pair_count, r in actual:
        assert pair_count == (pdf[a].notna() & pdf[b].notna()).sum()
        assert r == (
            None
            if np.isnan(expected[a][b])
            else pytest.approx(expected[a][b], abs=1e-7)
        )


def test_ranks_and_auc_are_correct_across_many_partitions(spark, settings):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    pdf = pd.DataFrame({"x": RNG.integers(0, 300, SIZE)})
    pdf["label"] = (pdf.x + RNG.normal(0, 90, SIZE) > 200).astype(int)
    pdf["inverse"] = -pdf.label * 1.0
    df = from_pandas(spark, pdf)

    pairwise_diffs = (
        pdf.x[pdf.label == 1].to_numpy()[:, None] - pdf.x[pdf.label == 0].to_numpy()
    )
    auc = float(np.mean((pairwise_diffs > 0) + (pairwise_diffs == 0) / 2))
    auc_df = compute_feature_auc(df, ["x", "inverse"], "label")
    assert_same_rows(auc_df, [("x", SIZE, auc, False), ("inverse", SIZE, 0.0, True)])

    counts = sorted(
        pdf.x.value_counts().items(), key=lambda entry: (-entry[1], entry[0])
    )
    assert_same_rows(
        build_frequency_table(df, "x"),
        [(x, n, n / SIZE, rank) for rank, (x, n) in enumerate(counts, 1)],
    )


def assert_near_rank(values: pd.Series, probability: float, estimate: float) -> None:
    assert (values < estimate).sum() <= (probability + 0.001) * len(values) + 1
    assert (values <= estimate).sum() >= (probability - 0.001) * len(values) - 1


def assert_distribution(values: pd.Series, summary: tuple) -> None:
    values = values.dropna().astype(float)
    count, minimum, *quartiles, maximum = summary
    if values.empty:
        assert summary == (0, None, None, None, None, None)
        return
    assert (count, minimum, maximum) == (len(values), values.min(), values.max())
    assert [minimum, *quartiles, maximum] == sorted([minimum, *quartiles, maximum])
    for probability, estimate in zip((0.25, 0.5, 0.75), quartiles, strict=True):
        assert_near_rank(values, probability, estimate)


def test_merged_sketches_stay_within_error_bounds(spark):
    df = spark.range(0, 1_000_000, numPartitions=40).selectExpr("id * id * id AS v")
    assert_distribution(
        pd.Series(np.arange(1_000_000) ** 3),
        to_tuples(sketches.compute_column_quartiles(df, ["v"]))[0][1:],
    )
    assert sketches.estimate_distinct_counts(
        df
    ).first().distinct_estimate == pytest.approx(1_000_000, rel=0.03)


def test_approximate_quartiles(spark, any_data):
    reports = read_pandas(any_data, REPORTS)
    grid = read_pandas(any_data, GRID)
    by_column = to_tuples(approx_numeric_quartiles(spark, any_data))
    assert len(by_column) == 9
    for row in by_column:
        assert_distribution(reports[row[0]], row[1:])

    years = pd.to_datetime(grid.valid_time).dt.year
    by_year = to_tuples(approx_yearly_temperature_quartiles(spark, any_data))
    assert sorted(row[0] for row in by_year) == sorted(set(years))
    for row in by_year:
        assert_distribution(grid.t2m[years == row[0]], row[1:])


def test_approximate_cardinality(spark, any_data):
    requests = read_pandas(any_data, REQUESTS)
    actual = to_tuples(approx_column_cardinality(spark, any_data))
    assert [name for name, *_ in actual] == list(requests)
    for name, count, estimate in actual:
        assert count == requests[name].count()
        assert estimate == pytest.approx(requests[name].nunique(), rel=0.03, abs=0)


def test_approximate_imputation_fills_only_missing_values(spark, any_data):
    before = (
        read_pandas(any_data, REPORTS)
        .set_index("record_id")
        .sort_index()[list(MEASURE_COLUMNS)]
    )
    after = (
        approx_median_imputation(spark, any_data)
        .toPandas()
        .set_index("record_id")
        .sort_index()
    )
    assert list(after.gap_count) == list(before.isna().sum(axis=1))
    for name in MEASURE_COLUMNS:
        not_null = before[name].notna()
        assert list(after[name][not_null]) == list(before[name][not_null])
        fill_values = after[name][~not_null].dropna().unique()
        assert len(fill_values) == (not_null.any() and not not_null.all())
        for fill_value in fill_values:
            assert_near_rank(before[name][not_null], 0.5, fill_value)
