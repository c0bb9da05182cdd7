"""Logistic regression for small feature sets, with a unit L2 (ridge) penalty on every coefficient.

MLlib cannot regularise the intercept, which these models need to keep coefficients finite on sparse or single-class
training data. Newton's method runs one aggregation per iteration and converges in about six iterations.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from marketbook.functions.sql import assign

INTERCEPT = "intercept"

_MAX_ITERATIONS = 100

# Newton's method converges quadratically, so after a step this small the coefficients are accurate to about ten digits.
_STEP_TOLERANCE = 1e-5


class LogisticFit(NamedTuple):
    """Fitted coefficients and standard errors for the intercept and each feature."""

    coefficients: dict[str, float]
    errors: dict[str, float]


def linear_score(coefficients: Mapping[str, float]) -> str:
    """Return SQL for a row's predicted log-odds."""
    terms = (
        f"{float(value)!r}D" + ("" if name == INTERCEPT else f" * {name}")
        for name, value in coefficients.items()
    )
    return " + ".join(terms)


def probability(coefficients: Mapping[str, float]) -> str:
    """Return SQL for a row's predicted probability."""
    return f"1 / (1 + exp(-({linear_score(coefficients)})))"


def fit_logistic(
    examples: DataFrame, features: Sequence[str], label: str, weight: str = "1"
) -> LogisticFit:
    """Fit coefficients that minimise the weighted log loss plus half their squared L2 norm. All are 0 for empty input.

    `examples` is scanned once per iteration, so it should be materialized. Features must be non-null.
    """
    names = [INTERCEPT, *features]
    feature_exprs = ["1", *features]
    upper_indices = np.triu_indices(len(names))
    sum_exprs = [
        f"{weight} * (greatest(score, 0) + ln(1 + exp(-abs(score))) - {label} * score)",
        *(f"residual * {expr}" for expr in feature_exprs),
        *(
            f"curvature * {feature_exprs[row]} * {feature_exprs[column]}"
            for row, column in zip(*upper_indices)
        ),
    ]

    def evaluate(beta: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the loss, Newton step and inverse Hessian at the coefficients `beta`."""
        scored = assign(
            assign(examples, score=linear_score(dict(zip(names, beta)))),
            chance="1 / (1 + exp(-score))",
        )
        derivatives = assign(
            scored,
            residual=f"{weight} * (chance - {label})",
            curvature=f"{weight} * chance * (1 - chance)",
        )
        loss, *totals = derivatives.selectExpr(
            *(f"coalesce(sum({expr}), 0D)" for expr in sum_exprs)
        ).first()
        hessian = np.zeros((len(names), len(names)))
        hessian[upper_indices] = hessian.T[upper_indices] = totals[len(names) :]
        inverse_hessian = np.linalg.inv(hessian + np.eye(len(names)))
        return (
            loss + beta @ beta / 2,
            inverse_hessian @ (beta + totals[: len(names)]),
            inverse_hessian,
        )

    coefficients = np.zeros(len(names))
    loss, step, covariance = evaluate(coefficients)
    for _ in range(_MAX_ITERATIONS):
        if np.abs(step).max() < _STEP_TOLERANCE:
            std_errors = np.sqrt(covariance.diagonal())
            return LogisticFit(
                dict(zip(names, (coefficients - step).tolist())),
                dict(zip(names, std_errors.tolist())),
            )
        next_loss, *rest = evaluate(coefficients - step)
        if next_loss <= loss * (1 + 1e-10):
            coefficients, loss, (step, covariance) = (
                coefficients - step,
                next_loss,
                rest,
            )
        else:
            step = step / 2
    raise RuntimeError(
        f"The logistic fit did not settle within {_MAX_ITERATIONS} steps."
    )
