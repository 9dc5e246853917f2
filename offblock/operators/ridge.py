"""Ridge logistic regression that fits a large table in a few passes, without caching it.

MLlib caches every row as a vector of doubles and scans them about thirty times. Here a pass is one
aggregation over scalar columns, and a bounded sample provides the initial weights and the Hessian.
The sample affects only the number of passes: the steps and the convergence check use the loss and
gradient of the full dataset, and the objective has a unique minimum.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exp, expr, lit, posexplode, when

from offblock.errors import ConvergenceError
from offblock.functions.draws import uniform_draw
from offblock.operators.classifiers import RIDGE_PENALTY, fit_ridge_logistic
from offblock.operators.row_features import LABEL
from offblock.scratch import checkpoint

SAMPLE_ROWS = 200_000

# The final step skips its evaluation pass if the gradient norm is already within the first
# tolerance and, at the previous step's convergence rate, is expected to fall within the second.
_MEASURED_TOLERANCE = 1e-4
_EXPECTED_TOLERANCE = 2e-6
_MAX_ITERATIONS = 500
_SUFFICIENT_DECREASE = 1e-4
_ROUNDING_TOLERANCE = 1e-11


@dataclass(frozen=True)
class LogisticWeights:
    """A fitted logistic regression, with coefficients on the original feature scale."""

    intercept: float
    coefficients: list[float]

    @classmethod
    def of(cls, model: LogisticRegressionModel) -> "LogisticWeights":
        return cls(model.intercept, model.coefficients.toArray().tolist())

    def probability(self, slots: Sequence[str]) -> Column:
        """Return the delay probability from the feature columns ``slots``. Supports streaming."""
        margin = expr(_weighted_sum_sql(self.coefficients, slots)) + self.intercept
        return 1 - 1 / (1 + exp(margin))


def fit_ridge(
    train_df: DataFrame,
    slots: Sequence[str],
    key: str,
    class_counts: Mapping[int, int],
    sample_rows: int = SAMPLE_ROWS,
) -> LogisticWeights:
    """Minimise the mean log-loss over all rows plus an L2 penalty on standardised coefficients.

    ``train_df`` holds the features in ``slots`` both as columns and as an assembled vector. A table
    no larger than the sample is fitted with MLlib, which finds the same minimum. A constant
    feature gets a coefficient of 0.
    """
    row_count = sum(class_counts.values())
    if row_count <= sample_rows:
        return LogisticWeights.of(fit_ridge_logistic(train_df))

    # Shift each feature by one of its own values so rounding cannot give a constant one variance.
    offsets = np.array(train_df.select(*slots).first(), dtype=float)
    input_cols = [f"x{i}" for i in range(len(slots) + 1)]
    shifted_exprs = [
        f"`{feature}` - {_double_literal_sql(offsets[i])} AS x{i + 1}"
        for i, feature in enumerate(slots)
    ]
    select_exprs = [f"int({LABEL}) AS y", "weight", "1D AS x0", *shifted_exprs]
    full_df = train_df.withColumn("weight", lit(1.0)).selectExpr(*select_exprs)

    # Stratify the sample so that even a very rare class is represented.
    fractions = {
        label: min(1.0, sample_rows / 2 / count)
        for label, count in class_counts.items()
    }
    fraction = when(col(LABEL) == 1, fractions[1]).otherwise(fractions[0])
    sample_df = train_df.filter(uniform_draw(col(key), "ridge") < fraction).withColumn(
        "weight", 1 / fraction
    )
    sample_loss = _LogLoss(
        checkpoint(sample_df.selectExpr(*select_exprs)), input_cols, row_count
    )

    baseline_weights = np.append(
        math.log(class_counts[1] / class_counts[0]), np.zeros(len(slots))
    )
    full_loss = _LogLoss(full_df, input_cols, row_count)
    # Rows that share a key are sampled together, so the sample can still miss a class.
    if sample_loss.rows.select("y").distinct().count() < len(class_counts):
        weights = _minimise(full_loss, full_loss, baseline_weights, baseline_weights)
    else:
        weights = _minimise(
            full_loss,
            sample_loss,
            _minimise(sample_loss, sample_loss, baseline_weights, baseline_weights),
            baseline_weights,
        )
    return LogisticWeights(
        float(weights[0] - weights[1:] @ offsets), weights[1:].tolist()
    )


@dataclass(frozen=True)
class _LogLoss:
    """Mean log-loss over rows of ``y``, ``weight`` and the inputs; the first input is a constant 1.

    The weighted rows represent a dataset of ``count`` rows.
    """

    rows: DataFrame
    inputs: Sequence[str]
    count: int

    def at(
        self, weights: np.ndarray, extra_exprs: Sequence[str] = ()
    ) -> list[np.ndarray]:
        """Compute the loss, its gradient and the means of ``extra_exprs`` in a single pass."""
        errors_df = self._with_margin(weights).selectExpr(
            "*",
            "greatest(z, 0D) - y * z + log1p(odds) AS loss",
            "if(z > 0, 1D, odds) / (1 + odds) - y AS error",
        )
        terms = ["1", "loss", *(f"error * {x}" for x in self.inputs), *extra_exprs]
        total_weight, *sums = errors_df.selectExpr(
            *(f"sum(weight * {term})" for term in terms)
        ).first()
        return np.split(np.array(sums) / total_weight, [1, 1 + len(self.inputs)])

    def curvature(self, weights: np.ndarray) -> np.ndarray:
        """Compute the Hessian of the loss at ``weights``."""
        hessian_weight = expr("weight * odds / ((1 + odds) * (1 + odds))")
        weighted_df = self._with_margin(weights).withColumn("bend", hessian_weight)
        exploded_df = weighted_df.select(
            "*", posexplode(array(*self.inputs)).alias("line", "x")
        )
        mean_exprs = (expr(f"sum(bend * x * {x}) / sum(weight)") for x in self.inputs)
        return np.array(sorted(exploded_df.groupBy("line").agg(*mean_exprs).collect()))[
            :, 1:
        ]

    def _with_margin(self, weights: np.ndarray) -> DataFrame:
        """Add the log odds ``z`` of a delay, and the ``odds`` of the less likely outcome."""
        margin = expr(_weighted_sum_sql(weights, self.inputs))
        return self.rows.withColumn("z", margin).selectExpr("*", "exp(-abs(z)) AS odds")


def _minimise(
    loss: _LogLoss,
    hessian_loss: _LogLoss,
    initial_weights: np.ndarray,
    baseline_weights: np.ndarray,
) -> np.ndarray:
    """Run BFGS with backtracking line search, taking the initial Hessian from ``hessian_loss``.

    ``theta`` holds the weights of the standardised inputs, and ``to_original`` maps them to the
    original scale. ``baseline_weights`` is the intercept-only model.
    """
    feature_cols = loss.inputs[1:]
    mean_loss, loss_gradient, moments = loss.at(
        initial_weights, [*feature_cols, *(f"{x} * {x}" for x in feature_cols)]
    )
    to_original, to_standardised = _standardisation_matrices(
        *moments.reshape(2, -1), loss.count
    )
    penalties = np.append(0, np.full(len(feature_cols), RIDGE_PENALTY))

    def add_penalty(
        theta: np.ndarray, mean_loss: np.ndarray, loss_gradient: np.ndarray
    ) -> tuple:
        penalty_gradient = penalties * theta
        return (
            mean_loss.item() + penalty_gradient @ theta / 2,
            loss_gradient @ to_original + penalty_gradient,
        )

    def evaluate(theta: np.ndarray) -> tuple:
        return add_penalty(theta, *loss.at(to_original @ theta)[:2])

    theta = to_standardised @ initial_weights
    objective, gradient = add_penalty(theta, mean_loss, loss_gradient)
    # An outlier missing from the sample can make the warm start worse than random guessing.
    if objective > math.log(2):
        theta = baseline_weights
        objective, gradient = evaluate(theta)
    hessian = to_original.T @ hessian_loss.curvature(
        to_original @ theta
    ) @ to_original + np.diag(penalties)

    step_size, convergence_rate = 1.0, 1.0
    for _ in range(_MAX_ITERATIONS):
        step = -step_size * np.linalg.solve(hessian, gradient)
        gradient_norm = np.linalg.norm(gradient)
        if (
            gradient_norm <= _MEASURED_TOLERANCE
            and gradient_norm * convergence_rate <= _EXPECTED_TOLERANCE
        ):
            return to_original @ (theta + step)
        new_objective, new_gradient = evaluate(theta + step)
        if new_objective <= objective + _SUFFICIENT_DECREASE * (gradient @ step):
            gradient_delta = new_gradient - gradient
            predicted_delta = hessian @ step
            hessian += np.outer(gradient_delta, gradient_delta) / (
                gradient_delta @ step
            )
            hessian -= np.outer(predicted_delta, predicted_delta) / (
                predicted_delta @ step
            )
            convergence_rate = min(1.0, np.linalg.norm(new_gradient) / gradient_norm)
            theta, objective, gradient, step_size = (
                theta + step,
                new_objective,
                new_gradient,
                1.0,
            )
        else:
            step_size /= 2
    raise ConvergenceError(
        f"The ridge model did not converge in {_MAX_ITERATIONS} passes."
    )


def _standardisation_matrices(
    means: np.ndarray, mean_squares: np.ndarray, row_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the matrices that map standardised weights to the original scale, and back."""
    variances = mean_squares - means**2
    has_variance = variances > _ROUNDING_TOLERANCE * mean_squares
    std_devs = np.sqrt(
        np.where(has_variance, variances, 0) * row_count / (row_count - 1)
    )
    scales = np.divide(1, std_devs, out=np.zeros(len(means)), where=has_variance)
    to_original = np.diag([1.0, *scales])
    to_standardised = np.diag([1.0, *std_devs])
    to_original[0, 1:], to_standardised[0, 1:] = -means * scales, means
    return to_original, to_standardised


def _weighted_sum_sql(weights: Sequence[float], columns: Sequence[str]) -> str:
    return " + ".join(
        f"{_double_literal_sql(weight)} * `{name}`"
        for weight, name in zip(weights, columns)
    )


def _double_literal_sql(value: float) -> str:
    return f"double('{float(value)!r}')"
