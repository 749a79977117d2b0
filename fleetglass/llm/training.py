"""Training utilities for both document classifiers: bounded sampling and logistic regression."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, exp, xxhash64

from fleetglass.llm.documents import text_or_empty

_NEWTON_STEPS = 30
_MAX_SWEEPS = 50
_TOLERANCE = 1e-4


def labelled_sample(docs: DataFrame, labels: DataFrame, max_examples: int) -> DataFrame:
    """Sample up to ``max_examples`` labelled documents as ``doc_id``, ``label`` and ``text``.

    ``labels`` has ``doc_id`` and ``label`` columns. Labels other than 0 and 1 are ignored, as are
    ids with conflicting labels. Sampling is deterministic and depends only on a hash of the id. An
    id with multiple texts is deduplicated to its lexicographically greatest text.
    """
    valid_labels = labels.filter(col("doc_id").isNotNull() & col("label").isin(0, 1))
    consistent_labels = (
        valid_labels.groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .filter("label IN (0, 1)")
    )
    sampled_labels = consistent_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    examples = docs.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    return examples.groupBy("doc_id", "label").agg(F.max("text").alias("text"))


def probability(log_odds: Column) -> Column:
    """Convert log odds to a probability with the logistic (sigmoid) function."""
    return 1 / (1 + exp(-log_odds))


def _coordinate_descent(
    hessian: np.ndarray,
    gradient: np.ndarray,
    initial_weights: np.ndarray,
    penalties: np.ndarray,
):
    """Minimize an L1-penalized quadratic around ``initial_weights`` by coordinate descent."""
    weights = initial_weights.copy()
    gradient = gradient.copy()
    for _ in range(_MAX_SWEEPS):
        prev_weights = weights.copy()
        for k in np.flatnonzero((weights != 0) | (np.abs(gradient) > penalties)):
            rho = hessian[k, k] * weights[k] - gradient[k]
            new_weight = np.sign(rho) * max(abs(rho) - penalties[k], 0) / hessian[k, k]
            gradient += hessian[k] * (new_weight - weights[k])
            weights[k] = new_weight
        if np.abs(weights - prev_weights).max() < _TOLERANCE:
            break
    return weights


def fit_lasso_logistic(
    features: np.ndarray, labels: np.ndarray, penalty: float
) -> tuple[float, np.ndarray]:
    """Return the intercept and weights that minimize mean log loss with an L1 ``penalty``.

    Uses proximal Newton steps, as in Friedman, Hastie and Tibshirani, "Regularization paths for
    generalized linear models via coordinate descent" (2010). Both classes must be present.
    """
    design_matrix = np.column_stack([np.ones(len(labels)), features])
    penalties = np.append(0, np.full(features.shape[1], penalty))

    def compute_loss(weights: np.ndarray) -> float:
        log_odds = design_matrix @ weights
        return np.mean(
            np.logaddexp(0, log_odds) - labels * log_odds
        ) + penalties @ np.abs(weights)

    weights = np.zeros(design_matrix.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = np.exp(-np.logaddexp(0, -design_matrix @ weights))
        variance = np.maximum(probs * (1 - probs), 1e-6)
        hessian = (design_matrix.T * variance) @ design_matrix / len(labels)
        gradient = design_matrix.T @ (probs - labels) / len(labels)
        step = _coordinate_descent(hessian, gradient, weights, penalties) - weights
        prev_loss = compute_loss(weights)
        while (
            np.abs(step).max() >= _TOLERANCE
            and compute_loss(weights + step) > prev_loss
        ):
            step /= 2
        weights += step
        if prev_loss - compute_loss(weights) < _TOLERANCE * prev_loss:
            break
    return float(weights[0]), weights[1:]
