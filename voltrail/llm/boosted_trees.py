"""Gradient-boosted trees for binary classification, trained with DataFrame aggregations and scored as one expression.

Features are discretised into fixed logarithmic bins. Each tree level takes one aggregation over all examples, which
sums the logistic loss gradients and Hessians per node, feature and bin to find the best splits (Chen and Guestrin,
2016). Histogram size depends on the number of bins and the tree depth, not on the number of examples.
"""

from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, expr

from voltrail.storage import materialize_as_parquet

_BINS_PER_DOUBLING = 32
_L2_PENALTY = 1.0
_MIN_GAIN = 1.0
_ROOT = 1


class _Sums(NamedTuple):
    gradient: float
    curvature: float

    def plus(self, other: "_Sums", sign: int = 1) -> "_Sums":
        return _Sums(
            self.gradient + sign * other.gradient,
            self.curvature + sign * other.curvature,
        )

    @property
    def best_step(self) -> float:
        return -self.gradient / (self.curvature + _L2_PENALTY)

    @property
    def loss_saved(self) -> float:
        return -self.gradient * self.best_step


@dataclass
class Tree:
    """A decision tree in which node ``n`` has children ``2n`` (feature bin <= threshold) and ``2n + 1``."""

    splits: dict[int, tuple[str, int]] = field(default_factory=dict)
    values: dict[int, float] = field(default_factory=dict)

    def sql(self, leaf_sql: Callable[[int], str], node: int = _ROOT) -> str:
        """Build a SQL expression that traverses the tree, rendering each leaf node with ``leaf_sql``."""
        if node not in self.splits:
            return leaf_sql(node)
        feature, threshold = self.splits[node]
        return f"if({feature} <= {threshold}, {self.sql(leaf_sql, 2 * node)}, {self.sql(leaf_sql, 2 * node + 1)})"

    def value_sql(self) -> str:
        return self.sql(lambda node: f"{self.values[node]!r}D")


@dataclass(frozen=True)
class BoostedTrees:
    features: Sequence[str]
    trees: Sequence[Tree]

    def with_probability(self, df: DataFrame, output_col: str) -> DataFrame:
        """Replace the feature columns with the positive-class probability, which is 0.5 if there are no trees."""
        binned = _bin_features(df, self.features)
        return binned.withColumn(output_col, expr(_probability_sql(self.trees))).drop(
            *self.features
        )


def fit_boosted_trees(
    examples: DataFrame,
    features: Sequence[str],
    label: str,
    n_trees: int,
    max_depth: int,
    learning_rate: float = 0.5,
) -> BoostedTrees:
    """Train on all rows with a non-null boolean ``label``. Negative or null feature values are treated as 0."""
    binned_counts = materialize_as_parquet(
        _bin_features(examples.filter(col(label).isNotNull()), features)
        .groupBy(*features)
        .agg(count("*").alias("n_examples"), count_if(label).alias("n_positive"))
    )
    trees = []
    for _ in range(0 if binned_counts.isEmpty() else n_trees):
        scored = binned_counts.withColumn("probability", expr(_probability_sql(trees)))
        trees.append(_grow_tree(scored, features, max_depth, learning_rate))
    return BoostedTrees(features, trees)


def _bin_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    bin_exprs = {
        name: expr(f"int({_BINS_PER_DOUBLING} * log2(1 + greatest({name}, 0)))")
        for name in features
    }
    return df.withColumns(bin_exprs)


def _probability_sql(trees: Sequence[Tree]) -> str:
    margin = " + ".join(["0D", *(tree.value_sql() for tree in trees)])
    return f"1 / (1 + exp(-({margin})))"


def _grow_tree(
    scored: DataFrame, features: Sequence[str], max_depth: int, learning_rate: float
) -> Tree:
    tree, frontier = Tree(), [_ROOT]
    while frontier and frontier[0] < 2**max_depth:
        best_splits = {}
        for (node, feature), histogram in _compute_histograms(
            scored, features, tree, frontier
        ).items():
            *prefix_sums, total = accumulate(histogram.values(), _Sums.plus)
            tree.values[node] = learning_rate * total.best_step
            for threshold, left in zip(histogram, prefix_sums):
                right = total.plus(left, -1)
                gain = left.loss_saved + right.loss_saved - total.loss_saved
                # The tolerance breaks ties in favour of the earlier split, regardless of Spark's summation order.
                if gain > best_splits.get(node, [_MIN_GAIN])[0] * (1 + 1e-9):
                    best_splits[node] = (gain, (feature, threshold), left, right)
        for node, (_, split, left, right) in best_splits.items():
            tree.splits[node] = split
            tree.values |= {
                2 * node: learning_rate * left.best_step,
                2 * node + 1: learning_rate * right.best_step,
            }
        frontier = [child for node in best_splits for child in (2 * node, 2 * node + 1)]
    return tree


def _compute_histograms(
    scored: DataFrame, features: Sequence[str], tree: Tree, nodes: list[int]
) -> dict[tuple[int, str], dict[int, _Sums]]:
    """Return gradient and Hessian sums per bin, in ascending bin order, for each given node and feature."""
    bin_sums = (
        scored.selectExpr(
            f"{tree.sql(str)} AS node",
            "n_examples * probability - n_positive AS gradient",
            "n_examples * probability * (1 - probability) AS curvature",
            f"posexplode(array({', '.join(features)})) AS (feature, step)",
        )
        .filter(col("node").isin(nodes))
        .groupBy("node", "feature", "step")
        .sum("gradient", "curvature")
    )
    histograms = defaultdict(dict)
    for node, feature_index, bin_index, gradient, hessian in sorted(bin_sums.collect()):
        histograms[node, features[feature_index]][bin_index] = _Sums(gradient, hessian)
    return histograms
