"""A RuleFit-style classifier: a sparse set of weighted rules, each a conjunction of thresholds.

Candidate rules come from shallow boosted trees, one per root-to-node path, and the lasso selects a
sparse subset (Friedman and Popescu, "Predictive learning via rule ensembles", 2008). The model is
interpretable and scores a DataFrame with a single Spark expression.
"""

import json
import math
import operator
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass
from functools import reduce
from typing import NamedTuple, Self

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

from fleetglass.llm.training import fit_lasso_logistic, probability

_MIN_LEAF = 3
_LEARNING_RATE = 0.4


class Condition(NamedTuple):
    """A threshold predicate on one statistic: ``>`` if ``above`` is true, otherwise ``<=``."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, statistics):
        """Evaluate the predicate on a struct column or a dict of arrays keyed by statistic name."""
        value = statistics[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]
Statistics = dict[str, np.ndarray]


def _evaluate_rule(rule: Rule, statistics):
    return reduce(operator.and_, (condition.holds(statistics) for condition in rule))


@dataclass(frozen=True)
class RuleEnsemble:
    """A model whose log odds of label 1 are the intercept plus the weights of matching rules."""

    intercept: float
    rules: tuple[tuple[Rule, float], ...] = ()

    def score(self, statistics: Column) -> Column:
        """Return the probability of label 1 for a struct column of statistics."""
        terms = (
            when(_evaluate_rule(rule, statistics), w).otherwise(0.0)
            for rule, w in self.rules
        )
        return probability(sum(terms, lit(self.intercept)))

    def __str__(self) -> str:
        lines = (
            f"{weight:+.3f} if {' and '.join(map(str, rule))}"
            for rule, weight in self.rules
        )
        return "\n".join([f"{self.intercept:+.3f}", *lines])

    def to_json(self) -> str:
        """Serialize the model to JSON that :meth:`from_json` can load."""
        return json.dumps(astuple(self))

    @classmethod
    def from_json(cls, text: str) -> Self:
        """Deserialize a model saved with :meth:`to_json`."""
        intercept, rules = json.loads(text)
        return cls(
            intercept,
            tuple((tuple(map(Condition._make, rule)), w) for rule, w in rules),
        )


def _find_best_split(values: np.ndarray, residuals: np.ndarray) -> tuple[float, float]:
    """Return the best split's squared error reduction and threshold (a midpoint of two values)."""
    order = np.argsort(values)
    values = values[order]
    left_sums = np.cumsum(residuals[order] - residuals.mean())[:-1]
    n_left = np.arange(1, len(values))
    n_right = len(values) - n_left
    is_valid = (values[:-1] < values[1:]) & (np.minimum(n_left, n_right) >= _MIN_LEAF)
    gains = np.where(is_valid, left_sums**2 * (1 / n_left + 1 / n_right), 0)
    best_idx = gains.argmax()
    return float(gains[best_idx]), float(values[best_idx : best_idx + 2].mean())


def _grow_leaf_paths(
    statistics: Statistics,
    residuals: np.ndarray,
    rows: np.ndarray,
    max_depth: int,
    path: Rule = (),
) -> Iterator[Rule]:
    """Grow a regression tree on the given row indices and yield each root-to-leaf path."""
    gain = 0
    if len(path) < max_depth and len(rows) >= 2 * _MIN_LEAF:
        splits = (
            (*_find_best_split(v[rows], residuals[rows]), name)
            for name, v in statistics.items()
        )
        gain, threshold, name = max(splits)
    if gain < 1e-9:
        yield path
        return
    for condition in (
        Condition(name, False, threshold),
        Condition(name, True, threshold),
    ):
        child_rows = rows[condition.holds(statistics)[rows]]
        yield from _grow_leaf_paths(
            statistics, residuals, child_rows, max_depth, (*path, condition)
        )


def _simplify_path(path: Rule) -> Rule:
    """Keep only the last bound for each statistic and direction, since it is the tightest."""
    return tuple(sorted({(cond.statistic, cond.above): cond for cond in path}.values()))


def _generate_candidate_rules(
    statistics: Statistics, labels: np.ndarray, n_trees: int, max_depth: int
) -> set[Rule]:
    """Fit boosted trees with row and feature subsampling, and return every root-to-node path."""
    rng = np.random.default_rng(0)
    names = list(statistics)
    rules = set()
    log_odds = np.full(len(labels), math.log(labels.mean() / (1 - labels.mean())))
    for _ in range(n_trees):
        probs = 1 / (1 + np.exp(-log_odds))
        residuals = labels - probs
        variance = probs * (1 - probs)
        feature_indices = rng.permutation(len(names))[: math.ceil(len(names) / 2)]
        sampled_features = {names[k]: statistics[names[k]] for k in feature_indices}
        rows = np.flatnonzero(rng.random(len(labels)) < 0.7)
        for path in filter(
            None, _grow_leaf_paths(sampled_features, residuals, rows, max_depth)
        ):
            in_leaf = _evaluate_rule(path, statistics)
            log_odds[in_leaf] += (
                _LEARNING_RATE
                * residuals[in_leaf].sum()
                / (variance[in_leaf].sum() + 1)
            )
            rules.update(_simplify_path(path[: end + 1]) for end in range(len(path)))
    return rules


def _deduplicate_rules(rules: set[Rule], statistics: Statistics) -> Sequence[Rule]:
    """Deduplicate rules that split the examples identically, keeping the shortest."""
    rule_by_split = {}
    for rule in sorted(rules, key=lambda rule: (len(rule), rule)):
        mask = _evaluate_rule(rule, statistics)
        rule_by_split.setdefault(np.packbits(mask ^ mask[0]).tobytes(), rule)
    return list(rule_by_split.values())


def fit_rule_ensemble(
    statistics: Statistics,
    labels: np.ndarray,
    n_trees: int = 30,
    max_depth: int = 3,
    penalty: float = 0.1,
) -> RuleEnsemble:
    """Fit a rule ensemble in memory. Deterministic given the same examples in the same order.

    The L1 penalty is ``penalty`` divided by the square root of the number of examples, so it scales
    with the size of spurious correlations. If no tree can split the examples, the model has no
    rules and predicts the smoothed positive rate, or 0.5 if there are no examples.
    """
    n_pos = labels.sum()
    n_neg = len(labels) - labels.sum()
    candidates = (
        _generate_candidate_rules(statistics, labels, n_trees, max_depth)
        if n_pos and n_neg
        else set()
    )
    if not candidates:
        return RuleEnsemble(math.log((n_pos + 0.5) / (n_neg + 0.5)))
    rules = _deduplicate_rules(candidates, statistics)
    design_matrix = np.column_stack(
        [_evaluate_rule(rule, statistics) for rule in rules]
    )
    intercept, weights = fit_lasso_logistic(
        design_matrix, labels, penalty / math.sqrt(len(labels))
    )
    selected = [
        (rule, float(weight))
        for rule, weight in zip(rules, weights)
        if abs(weight) > 1e-3
    ]
    return RuleEnsemble(
        intercept, tuple(sorted(selected, key=lambda pair: -abs(pair[1])))
    )
