"""Test fit concurrency: fits that saturate the cluster run sequentially, which does not affect their results."""

import threading

from pyspark.ml.base import Estimator

from epitherm.operators import training_set
from epitherm.plans.training import TrainingSettings
from tests.support import to_tuples

FAST_SETTINGS = TrainingSettings(trees=3)


def track_large_fit_concurrency(monkeypatch) -> list[int]:
    """Treat every table as large and return a list that records the number of active fits as each one starts."""
    monkeypatch.setattr(training_set, "FITTED_ROWS_PER_CORE", 1, raising=False)
    active_threads = set()
    concurrency_counts = []
    original_fit = Estimator.fit

    def fit_with_tracking(estimator, *args):
        active_threads.add(threading.get_ident())
        concurrency_counts.append(len(active_threads))
        try:
            return original_fit(estimator, *args)
        finally:
            active_threads.remove(threading.get_ident())

    monkeypatch.setattr(Estimator, "fit", fit_with_tracking)
    return concurrency_counts


def test_only_small_fits_run_concurrently(spark):
    row_capacity = (
        spark.sparkContext.defaultParallelism * training_set.FITTED_ROWS_PER_CORE
    )
    row_counts = [
        row_capacity // 4,
        row_capacity // 2,
        row_capacity,
        100 * row_capacity,
    ]
    assert [
        training_set.get_max_concurrent_fits(spark, row_count)
        for row_count in row_counts
    ] == [4, 2, 1, 1]
    assert training_set.get_max_concurrent_fits(spark, 0) > 4
