"""Differentially private counting.

User-level privacy requires applying, in order, :func:`dp_bound_contributions`, :func:`dp_count`,
:func:`dp_censor_groups`, :func:`dp_clamp_counts` and :func:`round_counts`; :func:`dp_release` runs
all of these. Noise alone still reveals which groups exist and does not bound the contribution of a
data subject with many rows.

The mechanisms follow Dwork et al., "Calibrating Noise to Sensitivity in Private Data Analysis"
(2006), and Wilson et al., "Differentially Private SQL with Bounded User Contribution" (2020).
Unrounded noise leaks through its low-order bits (Mironov, 2012), so publish only rounded counts.

Each randomized function generates a new secret key unless it is given a ``seed``. Anyone who knows
the seed can subtract the noise, so use seeds only in tests.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    getbit,
    greatest,
    inline,
    lit,
    rint,
    sequence,
    struct,
    try_divide,
    when,
)

from fleetglass.functions.randomness import (
    conceal_key,
    generate_key,
    laplace_noise,
    random_sort_key,
)
from fleetglass.operators.columns import filter_not_null
from fleetglass.operators.counting import count_subjects
from fleetglass.operators.ranking import top_n_per_key

NOISY_COUNT_COL = "priv_cnt"


def require_positive(name: str, value: float) -> None:
    """Raise ``ValueError`` unless a privacy parameter is positive and finite."""
    if not 0 < value < math.inf:
        raise ValueError(f"{name} must be positive and finite, got {value}")


@dataclass(frozen=True)
class Budget:
    """The (epsilon, delta) budget for one release and the maximum number of groups per subject."""

    epsilon: float = 1.0
    delta: float = 0.00001
    max_groups: int = 1

    def __post_init__(self):
        require_positive("epsilon", self.epsilon)
        if not 0 < self.delta < 1:
            raise ValueError(f"delta must lie between 0 and 1, got {self.delta}")
        if not isinstance(self.max_groups, int) or self.max_groups < 1:
            raise ValueError(
                f"max_groups must be a whole number from 1, got {self.max_groups}"
            )

    @property
    def threshold(self) -> float:
        """The minimum noisy count required to release a group.

        The probability that any group unique to a given subject reaches it is at most ``delta``.
        """
        delta_per_group = -math.expm1(math.log1p(-self.delta) / self.max_groups)
        return 1 - self.max_groups * math.log(2 * delta_per_group) / self.epsilon


def add_noise(
    counts: DataFrame,
    keys: Sequence[str],
    epsilon: float = 1.0,
    sensitivity: float = 1,
    seed: int | None = None,
) -> DataFrame:
    """Add ``priv_cnt``: ``cnt`` plus unrounded Laplace noise of scale ``sensitivity / epsilon``."""
    require_positive("epsilon", epsilon)
    require_positive("sensitivity", sensitivity)
    secret_key = conceal_key(counts.sparkSession, generate_key("noise", seed))
    # Include the count in the hash, since reusing the same noise would reveal changes in the data.
    noise = laplace_noise(secret_key, [*keys, "cnt"], sensitivity / epsilon)
    return counts.withColumn(NOISY_COUNT_COL, col("cnt") + noise)


def dp_count(
    df: DataFrame,
    keys: Sequence[str],
    subject_col: str,
    epsilon: float = 1.0,
    sensitivity: float = 1,
    seed: int | None = None,
) -> DataFrame:
    """Return each group's unrounded noisy count of rows with a subject, dropping the true count."""
    return add_noise(
        count_subjects(df, keys, subject_col), keys, epsilon, sensitivity, seed
    ).drop("cnt")


def dp_bound_contributions(
    df: DataFrame,
    keys: Sequence[str],
    subject_col: str,
    max_groups: int = 1,
    seed: int | None = None,
) -> DataFrame:
    """Deduplicate subject-group pairs and uniformly sample at most ``max_groups`` per subject."""
    pairs = filter_not_null(df, subject_col).select(subject_col, *keys).distinct()
    secret_key = conceal_key(df.sparkSession, generate_key("contributions", seed))
    randomized = pairs.withColumn("_draw", random_sort_key(secret_key, pairs.columns))
    return top_n_per_key(
        randomized, [subject_col], ["_draw", *keys], max_groups
    ).select(subject_col, *keys)


def dp_censor_groups(
    noisy: DataFrame, epsilon: float, delta: float, max_groups: int = 1
) -> DataFrame:
    """Suppress groups whose unrounded noisy count is low enough to come from a single subject."""
    return noisy.filter(
        col(NOISY_COUNT_COL) >= Budget(epsilon, delta, max_groups).threshold
    )


def dp_clamp_counts(noisy: DataFrame) -> DataFrame:
    """Clamp negative noisy counts to zero."""
    return noisy.withColumn(NOISY_COUNT_COL, greatest(NOISY_COUNT_COL, lit(0)))


def round_counts(noisy: DataFrame) -> DataFrame:
    """Round noisy counts to the nearest integer."""
    return noisy.withColumn(NOISY_COUNT_COL, rint(NOISY_COUNT_COL).cast("bigint"))


def release_bounded(
    bounded: DataFrame,
    keys: Sequence[str],
    subject_col: str,
    budget: Budget,
    seed: int | None = None,
) -> DataFrame:
    """Return publishable counts for rows already bounded to ``budget.max_groups`` per subject."""
    noisy = dp_count(
        bounded, keys, subject_col, budget.epsilon, budget.max_groups, seed
    )
    thresholded = dp_censor_groups(
        noisy, budget.epsilon, budget.delta, budget.max_groups
    )
    return round_counts(dp_clamp_counts(thresholded))


def dp_release(
    df: DataFrame,
    keys: Sequence[str],
    subject_col: str,
    budget: Budget,
    seed: int | None = None,
) -> DataFrame:
    """Return publishable counts of subjects per group, with all privacy protections applied."""
    bounded = dp_bound_contributions(df, keys, subject_col, budget.max_groups, seed)
    return release_bounded(bounded, keys, subject_col, budget, seed)


def join_exact_private(
    exact: DataFrame, private: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner-join ``priv_cnt`` onto the exact counts. Rows with null join keys are dropped."""
    return exact.join(private.select(*keys, NOISY_COUNT_COL), list(keys)).select(
        *exact.columns, NOISY_COUNT_COL
    )


@dataclass(frozen=True)
class Comparison:
    """Grouping columns and an optional filter for comparing exact and noisy counts."""

    by: Sequence[str] = ()
    where: Column | None = None


def dp_compare(joined: DataFrame, comparisons: Mapping[str, Comparison]) -> DataFrame:
    """Aggregate exact and noisy counts for several comparisons in one pass, using the same noise.

    Columns that a comparison does not group by are null.
    """
    group_cols = list(
        dict.fromkeys(name for spec in comparisons.values() for name in spec.by)
    )

    def build_key(label, spec):
        masked = (
            when(lit(name in spec.by), col(name)).alias(name) for name in group_cols
        )
        predicate = lit(True) if spec.where is None else spec.where
        return struct(when(predicate, label).alias("comparison"), *masked)

    groups = inline(
        array(*(build_key(label, spec) for label, spec in comparisons.items()))
    )
    return (
        filter_not_null(joined.select(groups, "cnt", NOISY_COUNT_COL), "comparison")
        .groupBy("comparison", *group_cols)
        .agg(
            count("*").alias("cells"),
            F.sum("cnt").alias("cnt"),
            F.sum(NOISY_COUNT_COL).alias(NOISY_COUNT_COL),
            avg(F.abs(col(NOISY_COUNT_COL) - col("cnt"))).alias("mean_abs_error"),
        )
    )


def dp_epsilon_sweep(
    counts: DataFrame,
    keys: Sequence[str],
    epsilons: Sequence[float],
    seed: int | None = None,
) -> DataFrame:
    """Return the mean absolute and relative error that noise adds to ``counts`` at each epsilon."""
    for epsilon in epsilons:
        require_positive("epsilon", epsilon)
    epsilon_array = array(*(lit(float(epsilon)) for epsilon in dict.fromkeys(epsilons)))
    trials = counts.withColumn("epsilon", explode(epsilon_array))
    secret_key = conceal_key(counts.sparkSession, generate_key("sweep", seed))
    noise = laplace_noise(secret_key, [*keys, "cnt", "epsilon"], 1 / col("epsilon"))
    return (
        trials.withColumn("_error", F.abs(noise))
        .groupBy("epsilon")
        .agg(
            count("*").alias("cells"),
            avg("_error").alias("mean_abs_error"),
            avg(try_divide("_error", "cnt")).alias("mean_rel_error"),
        )
    )


def reidentification_risk(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the cell count, singleton count and minimum cell size per non-empty key subset.

    ``counts`` must be grouped by all of ``keys``. Coarser cells are rolled up from those counts, so
    the underlying records are scanned once rather than once per subset.
    """
    subsets = counts.withColumn(
        "_subset", explode(sequence(lit(1), lit(2 ** len(keys) - 1)))
    )
    in_subset = {
        name: getbit("_subset", lit(bit)) == 1 for bit, name in enumerate(keys)
    }
    cells = subsets.groupBy(
        "_subset", *(when(in_subset[name], col(name)).alias(name) for name in keys)
    ).agg(F.sum("cnt").alias("cnt"))
    risks = cells.groupBy("_subset").agg(
        count("*").alias("cells"),
        count_if(col("cnt") == 1).alias("singleton_cells"),
        F.min("cnt").alias("smallest_cell"),
    )
    attributes = concat_ws(",", *(when(in_subset[name], name) for name in keys))
    return risks.select(attributes.alias("attributes"), *risks.columns[1:])
