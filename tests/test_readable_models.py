"""Test the interpretable models against NumPy reference solutions."""

import numpy as np
import pandas as pd
import pytest

from epitherm.columns import MEASURE_COLUMNS, RATE
from epitherm.errors import UnusableDataError
from epitherm.plans.readable_models import (
    fit_decision_tree,
    fit_linear_svm,
    fit_logistic_regression,
)
from epitherm.sources.schemas import REPORTS
from tests.support import read_json, read_pandas, to_tuples, write_table

PENALTY = np.diag([0.01] * len(MEASURE_COLUMNS) + [0])


@pytest.fixture(params=["small_data", "awkward_data"])
def folder(request):
    return request.getfixturevalue(request.param)


def load_imputed_measures(folder) -> tuple[pd.DataFrame, np.ndarray]:
    reports = read_pandas(folder, REPORTS)
    measures = reports[list(MEASURE_COLUMNS)].astype(float)
    return (
        measures.fillna(measures.dropna(axis=1, how="all").median()),
        (reports[RATE] > 50).to_numpy(),
    )


def build_signed_design_matrix(folder) -> tuple[np.ndarray, np.ndarray]:
    """Return the label-signed design matrix and class-balanced sample weights that sum to 1.

    Multiplying the matrix by the coefficients gives each row's margin.
    """
    measures, outbreak = load_imputed_measures(folder)
    scaled = (measures - measures.mean()) / measures.std(ddof=0)
    scaled.loc[:, measures.nunique() < 2] = 0.0
    design = np.c_[scaled, np.ones(len(scaled))] * np.where(outbreak, 1, -1)[:, None]
    return design, np.where(outbreak, 0.5 / outbreak.sum(), 0.5 / (~outbreak).sum())


def coefficients(result_df) -> np.ndarray:
    terms = dict(to_tuples(result_df))
    assert list(terms) == [*MEASURE_COLUMNS, "intercept"]
    return np.array(list(terms.values()))


def test_logistic_coefficients_match_newton_solution(spark, folder, output):
    design, weights = build_signed_design_matrix(folder)
    beta = np.zeros(design.shape[1])
    for _ in range(30):
        error_prob = 1 / (1 + np.exp(design @ beta))
        hessian = (
            design.T * (weights * error_prob * (1 - error_prob)) @ design + PENALTY
        )
        beta += np.linalg.solve(
            hessian, design.T @ (weights * error_prob) - PENALTY @ beta
        )
    assert coefficients(
        fit_logistic_regression(spark, folder, output)
    ) == pytest.approx(beta, abs=2e-4)
    assert read_json(output, "reports/logistic_regression.json")["converged"]


def test_svm_objective_is_no_worse_than_subgradient_descent(spark, folder, output):
    design, weights = build_signed_design_matrix(folder)

    def objective(coefs: np.ndarray) -> float:
        return weights @ np.maximum(0, 1 - design @ coefs) + coefs @ PENALTY @ coefs / 2

    beta = np.zeros(design.shape[1])
    for step in range(1, 5000):
        beta += (
            (design.T @ (weights * (design @ beta < 1)) - PENALTY @ beta)
            * 20
            / (step + 20)
        )
    assert objective(
        coefficients(fit_linear_svm(spark, folder, output))
    ) <= 1.002 * objective(beta)
    assert read_json(output, "reports/linear_svm.json")["converged"]


@pytest.mark.parametrize("job", [fit_logistic_regression, fit_linear_svm])
def test_linear_fit_rejects_single_class_data(spark, data, job):
    write_table(
        data,
        REPORTS,
        [{"record_id": n, RATE: 1.0, "rainfall_mm": float(n)} for n in range(5)],
    )
    with pytest.raises(UnusableDataError, match="Only one class"):
        job(spark, data)


def test_tree_node_counts_match_split_rules(spark, folder, small_data):
    measures, outbreak = load_imputed_measures(folder)
    node_masks = {1: np.ones(len(outbreak), bool)}
    predicted = np.zeros(len(outbreak), bool)
    for node, feature, threshold, size, outbreaks, prediction in sorted(
        to_tuples(fit_decision_tree(spark, folder))
    ):
        mask = node_masks.pop(node)
        assert node < 64 and (size, outbreaks) == (mask.sum(), outbreak[mask].sum())
        assert prediction == (outbreak[mask].mean() > outbreak.mean())
        if feature is None:
            predicted[mask] = prediction
        else:
            left_mask = (measures[feature] <= threshold).to_numpy()
            node_masks |= {2 * node: mask & left_mask, 2 * node + 1: mask & ~left_mask}
    assert not node_masks
    if folder == small_data:
        assert (predicted[outbreak].mean() + 1 - predicted[~outbreak].mean()) / 2 >= 0.7
