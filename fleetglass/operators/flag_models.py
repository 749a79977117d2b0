"""Regression models on a small number of binary features (flags).

With ``k`` flags there are at most ``2**k`` distinct feature combinations (cells), and fitting needs
only a few sufficient statistics per cell. Spark computes those with a regular aggregation, so solve
time is independent of the number of examples in a group. Null flags are treated as false.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, collect_list, count, count_if, when

from fleetglass.functions.numbers import all_finite
from fleetglass.operators.columns import filter_not_null
from fleetglass.operators.least_squares import solve_groups, summarize
from fleetglass.operators.regression import (
    LinearModel,
    exact_variance,
    predict_linear,
    r_squared,
)
from fleetglass.operators.skew import HotKeys, lookup_join
from fleetglass.sources.scratch import materialize_and_count

MAX_FLAGS = 14
# A mean squared error below this is floating-point noise and is reported as a perfect fit.
_NEGLIGIBLE_MSE = 1e-12
_NEWTON_STEPS = 200


def _binarize_flags(df: DataFrame, flags: Sequence[str]) -> DataFrame:
    if not 0 < len(flags) <= MAX_FLAGS:
        raise ValueError(f"from 1 to {MAX_FLAGS} flags are supported, got {len(flags)}")
    return df.withColumns(
        {
            name: col(name).cast("boolean").eqNullSafe(True).cast("double")
            for name in flags
        }
    )


def _aggregate_cells(
    examples: DataFrame, group: str, flags: Sequence[str], label: str
) -> DataFrame:
    exact_mean = when(F.min(label) == F.max(label), F.min(label)).otherwise(avg(label))
    return examples.groupBy(group, *flags).agg(
        count("*").alias("n"),
        (exact_variance(label) * count("*")).alias("_deviations"),
        exact_mean.cast("double").alias(label),
    )


def fit_linear_per_group(
    df: DataFrame, group: str, flags: Sequence[str], label: str
) -> DataFrame:
    """Fit OLS per group, returning ``n``, ``mse``, ``r2``, ``intercept`` and ``coefficients``."""
    cells = _aggregate_cells(
        _binarize_flags(df.filter(all_finite([label])), flags), group, flags, label
    )
    cells_by_group = cells.groupBy(group).agg(
        F.sum("n").alias("n"),
        collect_list(array("n", "_deviations", *flags, label)).alias("cells"),
    )
    mse = when(col("mse") < _NEGLIGIBLE_MSE, 0.0).otherwise(col("mse"))
    r2 = r_squared(mse, col("variance"))
    return solve_groups(cells_by_group).select(
        group, "n", mse.alias("mse"), r2.alias("r2"), "intercept", "coefficients"
    )


def fit_with_group_constants(
    df: DataFrame, group: str, flags: Sequence[str], label: str
) -> DataFrame:
    """Add ``prediction`` from a fixed-effects model: shared flag weights, one intercept per group.

    This is equivalent to least squares with a dummy variable per group, without building the
    dummies. Demeaning within each group leaves a regression on the flags alone with the same
    weights (Frisch-Waugh-Lovell), and each intercept is then its group's mean residual. Rows with
    a null group or a null or non-finite label are dropped.
    """
    valid_df = filter_not_null(df, group).filter(all_finite([label]))
    examples, num_rows = materialize_and_count(
        _binarize_flags(valid_df, flags), "examples"
    )
    window = Window.partitionBy(group)
    n = col("n")

    def demean(name):
        return col(name) - F.sum(n * col(name)).over(window) / F.sum(n).over(window)

    cells = _aggregate_cells(examples, group, flags, label)
    demeaned = cells.select(n, *(demean(name).alias(name) for name in (*flags, label)))
    summaries = summarize(demeaned, [*flags, label], weight=n)
    shared_model = LinearModel.from_summary(flags, summaries[0]) if summaries else None
    scored = predict_linear(shared_model, examples, "_shared")
    intercepts = scored.groupBy(group).agg(
        avg(col(label) - col("_shared")).alias("_own")
    )
    joined = lookup_join(
        scored, intercepts, [group], hot=HotKeys(examples, [group], num_rows)
    )
    return joined.select(
        *df.columns, (col("_shared") + col("_own")).alias("prediction")
    )


def _minimize_log_loss(
    x: np.ndarray, n: np.ndarray, n_pos: np.ndarray, penalty: float
) -> np.ndarray:
    """Run Newton's method on cells with features ``x``, ``n`` examples and ``n_pos`` positives."""
    ridge = np.append(0.0, np.full(x.shape[1] - 1, penalty))

    def loss(weights):
        logits = x @ weights
        log_loss = n_pos @ np.logaddexp(0, -logits) + (n - n_pos) @ np.logaddexp(
            0, logits
        )
        return log_loss + ridge @ weights**2 / 2

    weights = np.zeros(x.shape[1])
    for _ in range(_NEWTON_STEPS):
        p_pos, p_neg = np.exp(-np.logaddexp(0, [-x @ weights, x @ weights]))
        gradient = x.T @ ((n - n_pos) * p_pos - n_pos * p_neg) + ridge * weights
        step = np.linalg.solve((x.T * n * p_pos * p_neg) @ x + np.diag(ridge), gradient)
        if gradient @ step <= 1e-13 * loss(weights):
            return weights - step
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
    raise ArithmeticError(f"the logistic fit did not converge in {_NEWTON_STEPS} steps")


def fit_logistic(
    df: DataFrame, flags: Sequence[str], label: str, penalty: float = 1.0
) -> LinearModel | None:
    """Fit a logistic regression on a boolean label in a single pass over the data.

    The fit minimizes the total log loss plus an L2 term, ``penalty / 2`` times the sum of squared
    flag weights. Return None unless both classes are present.
    """
    if penalty <= 0:
        raise ValueError(f"the penalty must be positive, got {penalty}")
    examples = _binarize_flags(filter_not_null(df, label), flags)
    cells = examples.groupBy(*flags).agg(count("*"), count_if(label)).collect()
    data = np.array(cells, dtype=float).reshape(-1, len(flags) + 2)
    n, n_pos = data[:, -2], data[:, -1]
    if not 0 < n_pos.sum() < n.sum():
        return None
    weights = _minimize_log_loss(
        np.column_stack([np.ones(len(n)), data[:, :-2]]), n, n_pos, penalty
    )
    intercept, *coefficients = weights.tolist()
    return LinearModel(
        list(flags), coefficients, intercept, int(n.sum()), logistic=True
    )
