"""Interpretable models of the six reported measures, fitted on all reports for analysis rather than deployment."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from epitherm.columns import MEASURE_COLUMNS
from epitherm.errors import UnusableDataError
from epitherm.functions.values import create_local_df
from epitherm.operators import linear
from epitherm.operators.split import SEED, count_rows_by_class
from epitherm.operators.training_set import TrainingSet
from epitherm.operators.tree_rules import decision_tree, rule_table
from epitherm.plans.training_table import add_outbreak_label
from epitherm.sources.inputs import Inputs
from epitherm.sources.schemas import REPORTS
from epitherm.sources.workspace import Workspace

__all__ = ["fit_logistic_regression", "fit_linear_svm", "fit_decision_tree"]

log = logging.getLogger(__name__)


def _build_measures_training_set(spark: SparkSession, data_dir: str) -> TrainingSet:
    reports = add_outbreak_label(Inputs(spark, data_dir).read(REPORTS))
    return TrainingSet.learn(reports, MEASURE_COLUMNS, count_rows_by_class(reports))


def _fit_coefficients(
    training_set: TrainingSet,
    estimator: linear.LinearLearner,
    workspace: Workspace,
    name: str,
) -> DataFrame:
    if len(training_set.sizes) < 2:
        raise UnusableDataError(
            "Only one class occurs in the reports, so there is nothing to separate"
        )
    with training_set.examples() as examples:
        model = estimator.fit(examples)
    convergence = linear.convergence(model)
    if not convergence["converged"]:
        log.warning(
            "The %s fit did not converge in %d iterations",
            name,
            convergence["iterations"],
        )
    workspace.report(name, convergence)

    coefficients = dict(
        zip(
            training_set.preprocessing.element_sources,
            model.coefficients.toArray().tolist(),
        )
    )
    terms = [
        *((measure, coefficients.get(measure, 0.0)) for measure in MEASURE_COLUMNS),
        ("intercept", model.intercept),
    ]
    return create_local_df(workspace.spark, terms, "term string, coefficient double")


def fit_logistic_regression(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a logistic regression and return the change in outbreak log odds per standard deviation of each measure."""
    workspace = Workspace(spark, output_dir)
    return _fit_coefficients(
        _build_measures_training_set(spark, data_dir),
        linear.logistic_regression(),
        workspace,
        "logistic_regression",
    )


def fit_linear_svm(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a linear SVM outbreak classifier on the standardized measures and return its coefficients."""
    return _fit_coefficients(
        _build_measures_training_set(spark, data_dir),
        linear.linear_svm(),
        Workspace(spark, output_dir),
        "linear_svm",
    )


def fit_decision_tree(
    spark: SparkSession, data_dir: str, max_depth: int = 5
) -> DataFrame:
    """Fit a shallow decision tree and return its outbreak rules in the measures' original units.

    At node k, reports whose feature is at most the threshold go to child 2k and the rest to child 2k + 1.
    """
    scaled_set = _build_measures_training_set(spark, data_dir)
    training_set = replace(
        scaled_set, preprocessing=scaled_set.preprocessing.without_scaling()
    )
    with training_set.examples() as examples:
        tree = decision_tree(max_depth, SEED).fit(examples)
    return rule_table(tree, training_set.preprocessing.numeric, training_set.rows)
