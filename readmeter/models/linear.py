"""Linear models trained with Spark ML and applied as plain column expressions."""

from collections.abc import Callable, Sequence
from typing import Any

from pyspark.ml import Estimator, Model
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

# Round coefficients for reproducibility: digits beyond this depend on task completion order.
COEFFICIENT_DECIMALS = 6
MAX_ITERATIONS = 1000


def fit_to_convergence(
    estimator: Estimator, training: DataFrame, get_iterations: Callable[[Any], int]
) -> Model:
    """Fit until convergence, or raise. ``get_iterations`` extracts the iteration count from the model summary."""
    model = estimator.fit(training, {estimator.getParam("maxIter"): MAX_ITERATIONS})
    if get_iterations(model.summary) >= MAX_ITERATIONS:
        raise RuntimeError(
            f"{type(estimator).__name__} has not converged in {MAX_ITERATIONS} iterations."
        )
    return model


def fit_linear(
    estimator: Estimator, training: DataFrame, features: Sequence[str]
) -> Column:
    """Fit ``estimator`` to the ``label`` column and return the linear predictor as a column expression."""
    examples = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(training)
    model = fit_to_convergence(
        estimator, examples, lambda summary: summary.totalIterations
    )
    coefficients = [model.intercept, *model.coefficients.toArray()]
    intercept, *weights = (
        round(float(value), COEFFICIENT_DECIMALS) for value in coefficients
    )
    return intercept + sum(
        weight * col(name) for weight, name in zip(weights, features)
    )
