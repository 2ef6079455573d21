"""Test that results are unchanged when simulated executor losses drop shuffle outputs and cached partitions."""

from functools import partial

import pytest

from epitherm.plans.exploration import label_leak_check, region_value_counts
from epitherm.plans.outbreaks import place_year_outbreak_summary
from epitherm.plans.training import TrainingSettings, train_without_rate
from tests.support import assert_same_rows, repeated_losses

JOBS = {
    "range slices": label_leak_check,
    "row numbers": region_value_counts,
    "checkpointed medians": place_year_outbreak_summary,
    "cached training": partial(train_without_rate, settings=TrainingSettings(trees=10)),
}


@pytest.mark.parametrize("name", JOBS)
def test_job_recomputes_lost_partitions(spark, awkward_data, name):
    expected = JOBS[name](spark, awkward_data).toArrow()
    with repeated_losses(spark):
        assert_same_rows(JOBS[name](spark, awkward_data), expected)
