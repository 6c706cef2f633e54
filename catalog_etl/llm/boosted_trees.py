"""Gradient-boosted trees fitted by Spark, applied as plain expressions.

A fitted model is read into nested tuples, so it can score fields of an array element in SQL or
columns of a numpy array inside a task, without a row per item.
"""

from __future__ import annotations

import json
import re

import numpy as np
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class BoostedTrees:
    """Trees over named numeric features; `margin` above zero speaks for label 1."""

    def __init__(self, names: list[str], trees: list[tuple[float, object]]):
        self.names, self.trees = names, trees

    def margin(self, values: Column) -> Column:
        """values: an array of the features in the order of their names.

        Every leaf is a box of feature ranges, and the margin adds up the boxes that hold the values:
        one small expression, however many trees there are.
        """

        def leaves(node, low, high):
            if isinstance(node, float):
                yield low, high, node
            else:
                name, limit, below, above = node
                i = self.names.index(name)
                yield from leaves(below, low, high[:i] + [min(limit, high[i])] + high[i + 1 :])
                yield from leaves(above, low[:i] + [max(limit, low[i])] + low[i + 1 :], high)

        ends = [-1e300] * len(self.names), [1e300] * len(self.names)
        boxes = [
            {"value": weight * value, "ranges": [{"low": a, "high": b} for a, b in zip(low, high)]}
            for weight, tree in self.trees
            for low, high, value in leaves(tree, *ends)
        ]
        kind = "array<struct<value:double,ranges:array<struct<low:double,high:double>>>>"
        within = lambda value, ends: (value > ends["low"]) & (value <= ends["high"])
        return F.aggregate(
            F.from_json(F.lit(json.dumps(boxes)), kind),
            F.lit(0.0),
            lambda total, box: total
            + F.when(F.forall(F.zip_with(values, box["ranges"], within), lambda held: held), box["value"]).otherwise(0.0),
        )

    def probabilities(self, table: dict[str, np.ndarray]) -> np.ndarray:
        """Probabilities of label 1 for equally long arrays of the features."""

        def value(node):
            if isinstance(node, float):
                return node
            name, limit, low, high = node
            return np.where(table[name] <= limit, value(low), value(high))

        return 1 / (1 + np.exp(-2 * sum(weight * value(tree) for weight, tree in self.trees)))


def fit_boosted_trees(
    rows: DataFrame, names: list[str], label: str, trees: int = 10, depth: int = 3, weight: str | None = None, bins: int = 32
) -> BoostedTrees:
    """Fits to rows with numeric columns of these names and a label of 0 or 1, both of which must occur.

    `weight` names a column that says how much each row counts. Spark picks the limits to split at from a
    sample of rows, unless there are no more than 10,000 or than the square of `bins`.
    """
    vectors = VectorAssembler(inputCols=names, outputCol="_features").transform(rows)
    learner = GBTClassifier(featuresCol="_features", labelCol=label, maxIter=trees, maxDepth=depth, maxBins=bins, stepSize=0.3, seed=7)
    model = (learner.setWeightCol(weight) if weight else learner).fit(vectors)
    return BoostedTrees(names, _parsed(model.toDebugString, names))


def _parsed(text: str, names: list[str]) -> list[tuple[float, object]]:
    """The trees in a model's printed form: If/Else lines with a feature and a limit, Predict lines."""
    lines = iter(text.splitlines()[1:])

    def node():
        line = next(lines)
        if found := re.search(r"Predict: (\S+)", line):
            return float(found[1])
        feature, limit = re.search(r"If \(feature (\d+) <= (\S+)\)", line).groups()
        low = node()
        next(lines)  # the Else line repeats the condition
        return names[int(feature)], float(limit), low, node()

    return [(float(found[1]), node()) for line in lines if (found := re.search(r"Tree \d+ \(weight (\S+)\)", line))]
