"""Test the physical plans of performance-critical queries."""

import re

import pytest

from epitherm.plans import exploration
from epitherm.sources import schemas
from epitherm.sources.bundle import load_bundle
from epitherm.sources.inputs import Inputs
from tests.support import PYTHON_PLAN_NODE_PATTERN, get_physical_plan


def test_scoring_has_no_exchanges_or_python_udfs(spark, small_data, trained):
    model = load_bundle(spark, f"{trained}/models/without_rate").model
    plan = get_physical_plan(
        model.score(Inputs(spark, small_data).read(schemas.REQUESTS))
    )
    assert not re.search(f"Exchange|{PYTHON_PLAN_NODE_PATTERN}", plan)


def test_leak_check_shuffles_individual_values_once(spark, awkward_data):
    plan = get_physical_plan(exploration.label_leak_check(spark, awkward_data))
    assert plan.count("REPARTITION_BY_COL") == 1
    assert not re.search(r"rangepartitioning|hashpartitioning\([^)]*value#", plan)
