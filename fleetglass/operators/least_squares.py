"""Single-pass, mergeable sufficient statistics for solving least squares exactly.

A summary holds the row count, the column means and the R factor from a QR decomposition of the
centred rows. Its size depends only on the number of columns. Summaries of partitions, folds or
batches merge into the summary of their union, so one pass supports regular fits, cross-validation
and streaming. Unlike the normal equations, QR does not square the condition number, which matters
for features on very different scales.
"""

import sys
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Relative singular value cutoff below which the scaled features are treated as collinear.
_RANK_TOLERANCE = 1e-10
# Executors merge the per-partition summaries down to at most this many per group.
_MERGE_BUCKETS = 64
_PARTIAL_SCHEMA = (
    "lane int, group int, n double, mean array<double>, factor array<double>"
)


@dataclass(frozen=True)
class Summary:
    """Sufficient statistics for least squares on rows whose last column is the label."""

    n: float
    mean: np.ndarray
    factor: np.ndarray

    @classmethod
    def of(
        cls, rows: np.ndarray, weights: np.ndarray, *factors: np.ndarray
    ) -> "Summary":
        """Summarize weighted rows. For group means, ``factors`` are the within-group R factors."""
        # Shift by the first row so that a constant column becomes exactly zero.
        shifted = rows - rows[0]
        offset = weights @ shifted / weights.sum()
        centred = (shifted - offset) * np.sqrt(weights)[:, None]
        factor = np.linalg.qr(np.vstack([centred, *factors]), mode="r")
        return cls(float(weights.sum()), rows[0] + offset, factor)

    @classmethod
    def merge(cls, parts: Sequence["Summary"]) -> "Summary":
        """Merge partial summaries into a summary of all their rows."""
        means = np.array([part.mean for part in parts])
        sizes = np.array([part.n for part in parts])
        return cls.of(means, sizes, *(part.factor for part in parts))

    @classmethod
    def from_record(cls, record: dict) -> "Summary":
        """Deserialize a summary from the output of :meth:`to_record`."""
        mean = np.array(record["mean"])
        return cls(record["n"], mean, np.reshape(record["factor"], (-1, len(mean))))

    def to_record(self) -> dict:
        """Serialize the summary to a dict of Python numbers and lists."""
        return {
            "n": self.n,
            "mean": self.mean.tolist(),
            "factor": self.factor.ravel().tolist(),
        }

    @property
    def label_variance(self) -> float:
        """The population variance of the label."""
        return float(np.square(self.factor[:, -1]).sum() / self.n)

    def solve(self) -> tuple[float, np.ndarray]:
        """Solve for the intercept and coefficients (minimum norm after scaling, if not unique)."""
        features = self.factor[:, :-1]
        label = self.factor[:, -1]
        scale = np.abs(features).max(axis=0)
        scale[scale == 0] = 1
        coefficients = (
            np.linalg.lstsq(features / scale, label, rcond=_RANK_TOLERANCE)[0] / scale
        )
        return float(self.mean[-1] - self.mean[:-1] @ coefficients), coefficients

    def mse(self, intercept: float, coefficients: Sequence[float]) -> float:
        """Return the mean squared error of the given linear model on the summarized rows."""
        residual = np.append(np.negative(coefficients), 1.0)
        bias = self.mean @ residual - intercept
        return float(np.square(self.factor @ residual).sum() / self.n + bias**2)


def _merge_by_group(parts: Iterable[tuple[int, Summary]]) -> dict[int, Summary]:
    merged = {}
    for group, part in parts:
        merged[group] = (
            Summary.merge([merged[group], part]) if group in merged else part
        )
    return merged


def _emit_summaries(parts: Iterable[tuple[int, Summary]]) -> Iterator[pa.RecordBatch]:
    bucket = TaskContext.get().partitionId() % _MERGE_BUCKETS
    for group, summary in _merge_by_group(parts).items():
        keys = {"lane": np.int32(bucket), "group": np.int32(group)}
        yield pa.RecordBatch.from_pylist([{**keys, **summary.to_record()}])


def _summarize_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_summaries():
        for batch in batches:
            groups, weights, *values = (column.to_numpy() for column in batch.columns)
            rows = np.column_stack(values)
            for group in np.unique(groups):
                yield int(group), Summary.of(
                    rows[groups == group], weights[groups == group]
                )

    return _emit_summaries(iter_summaries())


def _merge_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    records = (record for batch in batches for record in batch.to_pylist())
    return _emit_summaries(
        (record["group"], Summary.from_record(record)) for record in records
    )


def summarize(
    df: DataFrame,
    columns: Sequence[str],
    group: Column | int = 0,
    weight: Column | float = 1.0,
) -> dict[int, Summary]:
    """Summarize ``columns``, which must be finite, by a low-cardinality group such as a fold ID.

    Input rows are not shuffled: each task summarizes its own partition.
    """
    exprs = (lit(weight), *map(col, columns))
    values = (expr.cast("double").alias(f"_{i}") for i, expr in enumerate(exprs))
    rows = df.select(lit(group).cast("int").alias("group"), *values)
    partials = rows.mapInArrow(_summarize_rows, _PARTIAL_SCHEMA)
    merged = (
        partials.repartition("lane")
        .mapInArrow(_merge_partials, _PARTIAL_SCHEMA)
        .collect()
    )
    return _merge_by_group(
        (row["group"], Summary.from_record(row.asDict())) for row in merged
    )


def solve_groups(df: DataFrame) -> DataFrame:
    """Fit a linear model to each row's ``cells``.

    The ``cells`` column is replaced by ``mse``, ``variance``, ``intercept`` and ``coefficients``.
    Each cell aggregates rows with identical features into an array holding the row count, the sum
    of squared label deviations, the features and the mean label.
    """
    passthrough_schema = df.drop("cells").schema
    passthrough_cols = passthrough_schema.names

    def fit_group(cells: np.ndarray) -> tuple:
        within_factor = np.zeros(cells.shape[1] - 2)
        within_factor[-1] = np.sqrt(cells[:, 1].sum())
        summary = Summary.of(cells[:, 2:], cells[:, 0], within_factor)
        intercept, coefficients = summary.solve()
        return (
            summary.mse(intercept, coefficients),
            summary.label_variance,
            intercept,
            coefficients,
        )

    def fit_batches(batches):
        for batch in filter(len, batches):
            cell_lists = batch.column("cells")
            sizes = cell_lists.value_lengths().to_numpy()
            stacked = cell_lists.flatten().flatten().to_numpy().reshape(sizes.sum(), -1)
            fits = zip(*map(fit_group, np.split(stacked, np.cumsum(sizes)[:-1])))
            yield pa.RecordBatch.from_arrays(
                [*map(batch.column, passthrough_cols), *map(pa.array, fits)],
                [*passthrough_cols, "mse", "variance", "intercept", "coefficients"],
            )

    fit_ddl = (
        "mse double, variance double, intercept double, coefficients array<double>"
    )
    return df.mapInArrow(fit_batches, f"{passthrough_schema.toDDL()}, {fit_ddl}")
