"""Multinomial logistic regression using Newton's method, with one pass over the data per iteration.

With a few dozen weights it converges in under ten passes where Spark ML's quasi-Newton solver takes dozens, and it
needs no special handling for a class without training examples.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, greatest, least, lit

from pitchlake.functions.vectors import to_matrix

# The precision of a Gaussian prior on every weight. It keeps weights finite on separable data and zero on empty input.
L2_PENALTY = 1.0
CONVERGENCE_TOLERANCE = 1e-7
MAX_ITERATIONS = 100
# Logits are clipped to this magnitude so that no probability underflows to zero.
MAX_LOGIT = 300.0


def fit_softmax(
    training_df: DataFrame, num_features: int, num_classes: int
) -> list[list[float]]:
    """Fit to the 0-based `label` column and return, per class, an intercept and a weight per `vector` component."""
    weights = np.zeros((num_classes, num_features + 1))
    step, best_loss = np.zeros_like(weights), np.inf
    for _ in range(MAX_ITERATIONS):
        loss, gradient, hessian = _objective(training_df, weights - step)
        if loss > best_loss * (1 + 1e-9):
            step /= 2
            continue
        weights, best_loss = weights - step, loss
        step = np.linalg.solve(hessian, gradient).reshape(weights.shape)
        # Softmax is invariant to a shift common to all classes, so that part of the step is only rounding error.
        step -= step.mean(axis=0)
        if np.abs(step).max() < CONVERGENCE_TOLERANCE:
            return (weights - step).round(9).tolist()
    raise RuntimeError(
        f"the logistic fit has not settled after {MAX_ITERATIONS} passes"
    )


def predict_probabilities(
    vector_column: str, weights: Sequence[Sequence[float]]
) -> list[Column]:
    """Return one predicted probability column per class for the features in `vector_column`."""

    def exp_logit(intercept: float, *coefficients: float) -> Column:
        logit = sum(
            (
                coef * col(vector_column)[index]
                for index, coef in enumerate(coefficients)
            ),
            lit(intercept),
        )
        return exp(least(greatest(logit, lit(-MAX_LOGIT)), lit(MAX_LOGIT)))

    exp_logits = [exp_logit(*class_weights) for class_weights in weights]
    return [numerator / sum(exp_logits) for numerator in exp_logits]


def _objective(
    training_df: DataFrame, weights: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the L2-regularised log loss over all rows, with its gradient and Hessian."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = np.column_stack(
                [np.ones(len(batch)), to_matrix(batch["vector"])]
            )
            logits = features @ weights.T
            log_probs = logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)
            probs = np.exp(log_probs)
            one_hot = np.eye(len(weights))[batch["label"].to_numpy()]
            softmax_jacobian = probs[:, :, None] * (
                np.eye(len(weights)) - probs[:, None, :]
            )
            hessian = np.einsum("nab,ni,nj->aibj", softmax_jacobian, features, features)
            sums = np.r_[
                -(log_probs * one_hot).sum(),
                ((probs - one_hot).T @ features).ravel(),
                hessian.ravel(),
            ]
            yield pa.record_batch({"term": np.arange(len(sums)), "value": sums})

    num_weights = weights.size
    totals = (
        L2_PENALTY
        * np.r_[
            np.square(weights).sum() / 2, weights.ravel(), np.eye(num_weights).ravel()
        ]
    )
    partial_sums = training_df.select("vector", "label").mapInArrow(
        compute_partial_sums, "term bigint, value double"
    )
    for term, value in partial_sums.groupBy("term").sum("value").collect():
        totals[term] += value
    return (
        totals[0],
        totals[1 : num_weights + 1],
        totals[num_weights + 1 :].reshape(num_weights, num_weights),
    )
