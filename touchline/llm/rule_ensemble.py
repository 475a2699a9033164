"""A sparse rule ensemble (Friedman and Popescu, 2008) that compiles to one Spark column.

Candidate rules come from shallow boosted trees: the path to each node is a conjunction of threshold
conditions. A lasso logistic regression then weights the rules and discards most of them.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import exp, lit, when

_LEARNING_RATE = 0.2
_ROW_SUBSAMPLE = 0.7
_FEATURE_SUBSAMPLE = 0.5
_MIN_LEAF_ROWS = 2
_GRADIENT_TOLERANCE = 1e-5


class Condition(NamedTuple):
    feature: str
    above: bool
    threshold: float

    def holds(self, features):
        """Evaluate the condition on either a mapping of NumPy arrays or a Spark struct column."""
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """Binary classifier whose log odds are ``intercept`` plus the weights of the matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def probability(self, features: Column) -> Column:
        """Return the probability of label 1 as a native Spark expression over a struct of features."""
        terms = [
            when(_evaluate_rule(rule, features), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        ]
        return 1 / (1 + exp(-_balanced_sum([lit(self.intercept), *terms])))

    def __str__(self) -> str:
        sorted_rules = sorted(self.weights.items(), key=lambda entry: -abs(entry[1]))
        lines = [
            f"{weight:+.3f} if {' and '.join(map(str, rule))}"
            for rule, weight in sorted_rules
        ]
        return "\n".join([f"{self.intercept:+.3f} always", *lines])


def fit_rule_ensemble(
    features: dict[str, np.ndarray],
    labels: np.ndarray,
    num_trees: int = 30,
    max_depth: int = 4,
    penalty: float = 0.1,
    seed: int = 0,
) -> RuleEnsemble:
    """Fit a rule ensemble to 0/1 ``labels``, with an L1 strength of ``penalty / sqrt(len(labels))``.

    If only one class is present, the model has no rules and predicts the Laplace-smoothed positive rate.
    """
    num_positives = labels.sum()
    if num_positives in (0, len(labels)):
        return RuleEnsemble(
            float(np.log((num_positives + 1) / (len(labels) - num_positives + 1))), {}
        )
    # Deduplicate rules that split the rows identically, keeping the shortest.
    rules_by_split = {}
    for rule in sorted(
        _generate_candidate_rules(
            features, labels, num_trees, max_depth, np.random.default_rng(seed)
        ),
        key=len,
    ):
        matches = _evaluate_rule(rule, features)
        rules_by_split.setdefault(np.packbits(matches ^ matches[0]).tobytes(), rule)
    rules = list(rules_by_split.values())
    design = (
        np.array([_evaluate_rule(rule, features) for rule in rules], bool)
        .reshape(len(rules), len(labels))
        .T
    )
    intercept, weights = fit_lasso_logistic(
        design, labels, penalty / np.sqrt(len(labels))
    )
    return RuleEnsemble(
        intercept,
        {rule: float(weight) for rule, weight in zip(rules, weights) if weight},
    )


def fit_lasso_logistic(
    design: np.ndarray, labels: np.ndarray, l1_strength: float
) -> tuple[float, np.ndarray]:
    """Return the intercept and weights that minimize mean log loss plus ``l1_strength`` times the weights' L1 norm.

    Columns enter the active set a few at a time, until no inactive column's gradient exceeds the penalty.
    """
    weights = np.zeros(design.shape[1])
    active = np.zeros(design.shape[1], bool)
    while True:
        intercept, weights[active] = _proximal_descent(
            design[:, active], labels, l1_strength, weights[active]
        )
        errors = _sigmoid(intercept + design[:, active] @ weights[active]) - labels
        violations = np.where(
            active, 0, np.abs(errors @ design) / len(labels) - l1_strength
        )
        if violations.max(initial=0) <= _GRADIENT_TOLERANCE:
            return intercept, weights
        active |= violations >= 0.8 * violations.max()


def _proximal_descent(
    design: np.ndarray,
    labels: np.ndarray,
    l1_strength: float,
    initial_weights: np.ndarray,
) -> tuple:
    """Run accelerated proximal gradient descent with restarts on centered columns until convergence."""
    # Rules are binary, so most rows are duplicates. Fit each distinct row once, weighted by its frequency.
    bits = np.ascontiguousarray(
        np.packbits(np.column_stack([design, labels > 0]), axis=1)
    )
    _, unique_indices, counts = np.unique(
        bits.view(f"V{bits.shape[1]}"), return_index=True, return_counts=True
    )
    design = design[unique_indices]
    labels = labels[unique_indices]
    sample_weights = counts / counts.sum()
    means = sample_weights @ design
    positive_rate = sample_weights @ labels
    centered = np.column_stack([np.ones(len(labels)), design - means])
    step_size = 4 / np.linalg.eigvalsh(centered.T * sample_weights @ centered)[-1]
    shrinkage = np.append(0, np.full(len(initial_weights), step_size * l1_strength))
    current = lookahead = np.append(
        np.log(positive_rate / (1 - positive_rate)), initial_weights
    )
    momentum_steps = 0
    while True:
        updated = (
            lookahead
            - step_size
            * (sample_weights * (_sigmoid(centered @ lookahead) - labels))
            @ centered
        )
        updated = np.sign(updated) * np.maximum(np.abs(updated) - shrinkage, 0)
        if np.abs(updated - lookahead).max() <= step_size * _GRADIENT_TOLERANCE:
            return float(updated[0] - means @ updated[1:]), updated[1:]
        momentum_steps = (
            0 if (lookahead - updated) @ (updated - current) > 0 else momentum_steps + 1
        )
        current, lookahead = updated, updated + momentum_steps / (
            momentum_steps + 3
        ) * (updated - current)


def _generate_candidate_rules(
    features: dict[str, np.ndarray],
    labels: np.ndarray,
    num_trees: int,
    max_depth: int,
    rng: np.random.Generator,
) -> Iterator[Rule]:
    """Yield the path to each node of boosted regression trees, each fitted to the residuals of the previous ones."""
    sort_indices = {
        name: np.argsort(values, kind="stable") for name, values in features.items()
    }
    residuals = labels - labels.mean()
    for _ in range(num_trees):
        sampled_features = rng.permutation(list(features))[
            : max(1, round(_FEATURE_SUBSAMPLE * len(features)))
        ].tolist()
        in_sample = rng.random(len(labels)) < _ROW_SUBSAMPLE
        nodes = [((), 0, np.ones(len(labels), bool))]
        while nodes:
            path, depth, in_node = nodes.pop()
            row_mask = in_node & in_sample
            splits = [
                (
                    *_best_split(
                        features[name],
                        residuals,
                        sort_indices[name][row_mask[sort_indices[name]]],
                    ),
                    name,
                )
                for name in (sampled_features if depth < max_depth else [])
            ]
            gain, threshold, name = max(splits, default=(0, None, None))
            if gain > 1e-12:
                for above in (False, True):
                    condition = Condition(name, above, threshold)
                    rule = (
                        *(
                            ancestor
                            for ancestor in path
                            if ancestor[:2] != condition[:2]
                        ),
                        condition,
                    )
                    nodes.append((rule, depth + 1, in_node & condition.holds(features)))
                    yield rule
            elif row_mask.any():
                residuals[in_node] -= _LEARNING_RATE * residuals[row_mask].mean()


def _best_split(
    values: np.ndarray, residuals: np.ndarray, sort_indices: np.ndarray
) -> tuple[float, float]:
    """Return the largest reduction in squared error and the threshold that achieves it."""
    count = len(sort_indices)
    values = values[sort_indices]
    left_sizes = np.flatnonzero(np.diff(values)) + 1
    left_sizes = left_sizes[
        (left_sizes >= _MIN_LEAF_ROWS) & (left_sizes <= count - _MIN_LEAF_ROWS)
    ]
    if not len(left_sizes):
        return 0.0, 0.0
    sums = np.cumsum(residuals[sort_indices])
    gains = (
        (sums[left_sizes - 1] - sums[-1] * left_sizes / count) ** 2
        * count
        / (left_sizes * (count - left_sizes))
    )
    split_index = left_sizes[gains.argmax()]
    return float(gains.max()), float(
        (values[split_index - 1] + values[split_index]) / 2
    )


def _evaluate_rule(rule: Rule, features):
    return reduce(and_, (condition.holds(features) for condition in rule))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _balanced_sum(terms: Sequence[Column]) -> Column:
    mid = len(terms) // 2
    return _balanced_sum(terms[:mid]) + _balanced_sum(terms[mid:]) if mid else terms[0]
