"""A random forest trained with DataFrame aggregations and evaluated as a column expression."""

import math
import sys
from dataclasses import dataclass, field
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_repeat,
    avg,
    col,
    explode,
    floor,
    lead,
    lit,
    percentile,
    pmod,
    sequence,
    size,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from lakewright.execution import materialize
from lakewright.functions.logic import let
from lakewright.llm.expressions import array_literal, total, uniform

BINS = 32
# CDF of Poisson(1), used to sample each example's bootstrap weight per tree.
POISSON_CDF = list(accumulate(math.exp(-1) / math.factorial(k) for k in range(8)))


@dataclass
class RandomForest:
    """A forest stored as parallel lists indexed by node; the first ``trees`` nodes are the roots.

    A row goes to ``children[node]``, or to ``children[node] + 1`` if its feature exceeds the
    threshold. Leaves point to themselves, and ``shares`` holds each node's positive label rate.
    """

    trees: int
    depth: int = 0
    features: list[int] = field(default_factory=list)
    thresholds: list[float] = field(default_factory=list)
    children: list[int] = field(default_factory=list)
    shares: list[float] = field(default_factory=list)

    def add_leaf(self, positive_rate: float) -> None:
        """Append a leaf."""
        self.children.append(len(self.children))
        self.features.append(0)
        self.thresholds.append(sys.float_info.max)
        self.shares.append(positive_rate)

    def leaf(self, root: Column, values: Column) -> Column:
        """Return the index of the leaf that a feature vector reaches from ``root``."""
        features = array_literal(self.features, "array<int>")
        thresholds = array_literal(self.thresholds, "array<double>")
        children = array_literal(self.children, "array<int>")

        def descend(node: Column, _: Column) -> Column:
            return children[node] + (values[features[node]] > thresholds[node]).cast(
                "int"
            )

        return aggregate(array_repeat(lit(0), self.depth), root, descend)

    def probability(self, values: Column) -> Column:
        """Return a feature vector's positive-class probability, averaged over all trees."""
        positive_rates = array_literal(self.shares, "array<double>")
        roots = sequence(lit(0), lit(self.trees - 1))
        votes = let(
            values,
            lambda vector: transform(
                roots, lambda root: positive_rates[self.leaf(root, vector)]
            ),
        )
        return total(votes) / self.trees


def fit_random_forest(
    examples: DataFrame, trees: int = 24, max_depth: int = 8
) -> RandomForest:
    """Fit a forest on ``(key, values, label)`` rows: a seed, an array of doubles, and a boolean.

    Each tree uses a bootstrap sample, and each split a random feature subset. One aggregation grows
    all trees by a level, and only the chosen splits are collected. The model predicts 0.5 if the
    training set is empty, or the observed class if there is only one.
    """
    examples = materialize(examples)
    positive_rate, n_features = examples.agg(
        avg(col("label").cast("int")), F.max(size("values"))
    ).first()
    forest = RandomForest(trees)
    for _ in range(trees):
        forest.add_leaf(0.5 if positive_rate is None else positive_rate)
    if positive_rate in (None, 0, 1):
        return forest
    thresholds = _compute_split_thresholds(examples, n_features)
    bins = zip_with(
        "values",
        array_literal(thresholds, "array<array<double>>"),
        lambda value, bin_edges: size(F.filter(bin_edges, lambda edge: edge < value)),
    )
    weight = sum((uniform("key", "tree") > bound).cast("int") for bound in POISSON_CDF)
    samples = examples.withColumn("bins", bins)
    samples = samples.withColumn("tree", explode(sequence(lit(0), lit(trees - 1))))
    samples = samples.withColumn("weight", weight).filter("weight > 0")
    while forest.depth < max_depth and (
        splits := _find_best_splits(samples, forest, n_features)
    ):
        for split in sorted(splits):
            forest.features[split.node] = split.feature
            forest.thresholds[split.node] = thresholds[split.feature][split.cut]
            forest.children[split.node] = len(forest.children)
            forest.add_leaf(split.low_share)
            forest.add_leaf(split.high_share)
        forest.depth += 1
    return forest


def _compute_split_thresholds(
    examples: DataFrame, n_features: int
) -> list[list[float]]:
    """Return each feature's candidate thresholds: the midpoints between its distinct quantiles."""
    levels = array_literal([i / BINS for i in range(BINS + 1)], "array<double>")
    quantile_exprs = [
        percentile(col("values")[feature], levels) for feature in range(n_features)
    ]
    quantiles = [
        sorted(set(values)) for values in examples.agg(*quantile_exprs).first()
    ]
    return [
        [(low + high) / 2 for low, high in zip(values, values[1:])]
        for values in quantiles
    ]


def _find_best_splits(
    samples: DataFrame, forest: RandomForest, n_features: int
) -> list[Row]:
    """Find each impure leaf's split with the highest Gini gain over a random feature subset."""
    positive_rate = array_literal(forest.shares, "array<double>")[col("node")]
    draws = range(math.ceil(math.sqrt(n_features)) + 1)
    feature_subset = [
        pmod(F.hash("node", lit(forest.depth), lit(draw)), n_features) for draw in draws
    ]
    feature_subset = when(
        (positive_rate > 0) & (positive_rate < 1),
        array_distinct(array(*feature_subset)),
    )
    node_samples = samples.withColumn("node", forest.leaf(col("tree"), col("values")))
    node_samples = node_samples.withColumn("feature", explode(feature_subset))
    histogram = node_samples.groupBy(
        "node", "feature", col("bins")[col("feature")].alias("bin")
    ).agg(
        F.sum("weight").alias("all"),
        F.sum(col("weight") * col("label").cast("int")).alias("positive"),
    )
    feature_window = Window.partitionBy("node", "feature")
    cumulative_window = feature_window.orderBy("bin")
    n_left, n_left_positive = (
        F.sum(name).over(cumulative_window) for name in ("all", "positive")
    )
    n_right = F.sum("all").over(feature_window) - n_left
    left_rate = n_left_positive / n_left
    right_rate = try_divide(
        F.sum("positive").over(feature_window) - n_left_positive, n_right
    )
    candidates = histogram.repartition("node").select(
        "node",
        struct(
            (
                n_left / (n_left + n_right) * n_right * (left_rate - right_rate) ** 2
            ).alias("gain"),
            "feature",
            floor((col("bin") + lead("bin").over(cumulative_window) - 1) / 2).alias(
                "cut"
            ),
            left_rate.alias("low_share"),
            right_rate.alias("high_share"),
        ).alias("option"),
    )
    best_splits = (
        candidates.filter("option.gain > 0")
        .groupBy("node")
        .agg(F.max("option").alias("option"))
    )
    return best_splits.select("node", "option.*").collect()
