"""Fit, apply and evaluate linear models.

All least-squares fits include an intercept, apply no regularization, and use only rows with finite
features and labels.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, exp, lit, pmod, var_pop, when
from pyspark.sql.types import NumericType

from fleetglass.functions.numbers import all_finite
from fleetglass.operators.columns import require_columns
from fleetglass.operators.least_squares import Summary, summarize
from fleetglass.schemas import BIGINT, DOUBLE, INT, LABEL, STRING, columns
from fleetglass.session import create_small_dataframe

_TERMS_SCHEMA = columns(term=STRING, value=DOUBLE, n=BIGINT)
_FOLD_METRICS_SCHEMA = columns(
    fold=INT, n_train=BIGINT, n_test=BIGINT, mse=DOUBLE, r2=DOUBLE
)


def _balanced_sum(terms: Sequence[Column]) -> Column:
    """Sum columns in a balanced expression tree, which stays shallow with thousands of terms."""
    middle = len(terms) // 2
    return (
        _balanced_sum(terms[:middle]) + _balanced_sum(terms[middle:])
        if middle
        else terms[0]
    )


@dataclass(frozen=True)
class LinearModel:
    """A linear model fitted on ``n`` rows. If ``logistic``, the linear predictor is log-odds."""

    features: Sequence[str]
    coefficients: Sequence[float]
    intercept: float
    n: int
    logistic: bool = False

    @classmethod
    def from_summary(cls, features: Sequence[str], summary: Summary) -> "LinearModel":
        """Fit a least-squares model from summary statistics."""
        intercept, coefficients = summary.solve()
        return cls(list(features), coefficients.tolist(), intercept, int(summary.n))

    def prediction(self) -> Column:
        """Return the predicted value or probability column; null if any feature is not finite."""
        terms = [
            col(name) * weight for name, weight in zip(self.features, self.coefficients)
        ]
        raw_prediction = _balanced_sum([lit(self.intercept), *terms])
        return when(
            all_finite(self.features),
            1 / (1 + exp(-raw_prediction)) if self.logistic else raw_prediction,
        )

    def evaluate(self, summary: Summary) -> tuple[float, float]:
        """Compute MSE and R-squared (see :func:`r_squared`) from summary statistics."""
        mse = summary.mse(self.intercept, self.coefficients)
        variance = summary.label_variance
        return mse, (1 - mse / variance if variance else float(mse == 0))


def r_squared(mse: Column, variance: Column) -> Column:
    """Compute R-squared. For constant labels, return 1 for a perfect fit and 0 otherwise."""
    return when(variance > 0, 1 - mse / variance).otherwise((mse == 0).cast("double"))


def exact_variance(col_name: str) -> Column:
    """Compute a group's population variance, returning exactly zero if all values are equal."""
    return when(F.min(col_name) == F.max(col_name), 0.0).otherwise(var_pop(col_name))


def feature_columns(
    df: DataFrame, label: str = LABEL, exclude: Sequence[str] = ()
) -> list[str]:
    """List all columns except ``label`` and ``exclude``. Features and label must be numeric."""
    require_columns(df, [label])
    features = [name for name in df.columns if name != label and name not in exclude]
    if not features:
        raise ValueError(f"there are no feature columns besides {label!r}")
    for name in (*features, label):
        if not isinstance(df.schema[name].dataType, NumericType):
            raise TypeError(f"column {name!r} is {dict(df.dtypes)[name]}, not a number")
    return features


def features_and_label(
    df: DataFrame, label: str = LABEL, exclude: Sequence[str] = ()
) -> DataFrame:
    """Select the ``exclude`` columns, a ``features`` array and ``label`` from the finite rows.

    Apply ``pyspark.ml.functions.array_to_vector`` to use the result with any MLlib estimator.
    """
    features = feature_columns(df, label, exclude)
    return df.filter(all_finite([*features, label])).select(
        *exclude,
        array(*(col(name).cast("double") for name in features)).alias("features"),
        col(label).cast("double").alias("label"),
    )


def summarize_finite_rows(
    df: DataFrame, features: Sequence[str], label: str = LABEL, group: Column | int = 0
) -> dict[int, Summary]:
    """Summarize rows with finite features and labels by group, omitting groups with none."""
    required_cols = [*features, label]
    require_columns(df, required_cols)
    return summarize(df.filter(all_finite(required_cols)), required_cols, group)


def fit_linear(
    df: DataFrame, features: Sequence[str], label: str = LABEL
) -> LinearModel | None:
    """Fit ordinary least squares in one pass. Return ``None`` if there are no valid rows."""
    summaries = summarize_finite_rows(df, features, label)
    return LinearModel.from_summary(features, summaries[0]) if summaries else None


def model_terms(spark: SparkSession, model: LinearModel | None) -> DataFrame:
    """Return the intercept and coefficients as ``term``/``value`` rows with sample size ``n``."""
    if model is None:
        return create_small_dataframe(spark, [], _TERMS_SCHEMA)
    terms = [("intercept", model.intercept), *zip(model.features, model.coefficients)]
    return create_small_dataframe(
        spark, [(*term, model.n) for term in terms], _TERMS_SCHEMA
    )


def predict_linear(
    model: LinearModel | None, df: DataFrame, output_col: str = "prediction"
) -> DataFrame:
    """Add predictions to a batch or streaming DataFrame; all null if ``model`` is ``None``."""
    if model is None:
        return df.withColumn(output_col, lit(None).cast("double"))
    require_columns(df, model.features, "the table to be scored")
    return df.withColumn(output_col, model.prediction())


def regression_metrics(
    scored: DataFrame,
    label: str = LABEL,
    prediction: str = "prediction",
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute ``n``, ``mean_error``, ``mse`` and ``r2`` over finite label-prediction pairs."""
    error = col(label) - col(prediction)
    mse = avg(error * error)
    return (
        scored.filter(all_finite([label, prediction]))
        .groupBy(*by)
        .agg(
            count("*").alias("n"),
            avg(error).alias("mean_error"),
            mse.alias("mse"),
            r_squared(mse, exact_variance(label)).alias("r2"),
        )
    )


def cross_validate_linear(
    df: DataFrame, features: Sequence[str], label: str, row_id: str, folds: int = 5
) -> DataFrame:
    """Run k-fold cross-validation in a single pass and return the metrics for each fold.

    Each row is assigned to a fold by its integer ``row_id`` modulo ``folds``.
    """
    if folds < 2:
        raise ValueError(f"at least 2 folds are needed, got {folds}")
    summaries = summarize_finite_rows(df, features, label, pmod(row_id, lit(folds)))
    rows = []
    for fold, test_summary in sorted(summaries.items()):
        if train_summaries := [
            summary for fold_id, summary in summaries.items() if fold_id != fold
        ]:
            model = LinearModel.from_summary(features, Summary.merge(train_summaries))
            rows.append(
                (fold, model.n, int(test_summary.n), *model.evaluate(test_summary))
            )
    return create_small_dataframe(df.sparkSession, rows, _FOLD_METRICS_SCHEMA)
