"""Train small boosted-tree classifiers with Spark ML and score them as plain column expressions.

A trained model is a list of trees that becomes nested ``CASE WHEN``
expressions, so it scores millions of rows, or items inside an array, within
any projection. Isotonic regression on rows that the trees did not see turns
the raw scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.text import let
from tidemark.sources.workspace import shared_root


@dataclass(frozen=True)
class Split:
    feature: int
    threshold: float
    left: Split | float
    right: Split | float

    def column(self, features: Sequence[Column]) -> Column:
        left, right = (x.column(features) if isinstance(x, Split) else F.lit(x) for x in (self.left, self.right))
        return F.when(features[self.feature] <= self.threshold, left).otherwise(right)


@dataclass(frozen=True)
class BoostedTrees:
    """Weighted trees and the calibration curve (raw scores and their probabilities)."""

    trees: tuple[tuple[float, Split | float], ...]
    curve: tuple[tuple[float, float], ...] = ()

    def raw(self, features: Sequence[Column]) -> Column:
        """The uncalibrated score, from 0 to 1."""
        margin = F.lit(0.0)
        for weight, tree in self.trees:
            margin = margin + weight * (tree.column(features) if isinstance(tree, Split) else F.lit(tree))
        return 1 / (1 + F.exp(-2 * margin))

    def probability(self, features: Sequence[Column]) -> Column:
        """The calibrated probability, interpolated between the points of the curve."""
        if not self.curve:
            return self.raw(features)
        points = F.array(*[F.struct(F.lit(x).alias("x"), F.lit(y).alias("y")) for x, y in self.curve])

        def between(raw: Column) -> Column:
            below = F.element_at(F.filter(points, lambda p: p["x"] <= raw), -1)
            above = F.get(F.filter(points, lambda p: p["x"] > raw), F.lit(0))
            return let(
                F.struct(below.alias("a"), above.alias("b")),
                lambda n: F.when(n["a"].isNull(), n["b"]["y"])
                .when(n["b"].isNull(), n["a"]["y"])
                .otherwise(n["a"]["y"] + (n["b"]["y"] - n["a"]["y"]) * (raw - n["a"]["x"]) / (n["b"]["x"] - n["a"]["x"])),
            )

        first, last = self.curve[0], self.curve[-1]
        return let(
            self.raw(features),
            lambda raw: F.when(raw <= first[0], F.lit(first[1])).when(raw >= last[0], F.lit(last[1])).otherwise(between(raw)),
        )


def _read_tree(node) -> Split | float:
    if node.subtreeDepth() == 0:
        return float(node.prediction())
    split = node.split()
    return Split(split.featureIndex(), float(split.threshold()), _read_tree(node.leftChild()), _read_tree(node.rightChild()))


def fit_boosted_trees(
    rows: DataFrame, features: Sequence[str], label: str, rounds: int = 12, depth: int = 3, seed: int = 7
) -> BoostedTrees | None:
    """Boosted trees from two thirds of ``rows``, calibrated on the other third.

    ``rows`` must be small (a bounded training sample): it is computed once and
    kept in the shared checkpoint folder. Returns None when the rows hold only
    one of the labels 0 and 1.
    """
    shared_root(rows.sparkSession)
    kept = rows.select(F.col(label).cast("double").alias("label"), *features)
    kept = VectorAssembler(inputCols=list(features), outputCol="features").transform(kept).select("label", "features")
    kept = kept.withColumn("part", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(3))).checkpoint().coalesce(2)
    held = {(r["label"], r["fit"]) for r in kept.groupBy("label", (F.col("part") > 0).alias("fit")).count().collect()}
    if not {(0.0, True), (1.0, True)} <= held:
        return None
    model = GBTClassifier(maxIter=rounds, maxDepth=depth, seed=seed, stepSize=0.3).fit(kept.where("part > 0"))
    trees = tuple((w, _read_tree(t._java_obj.rootNode())) for w, t in zip(model.treeWeights, model.trees))
    if not {(0.0, False), (1.0, False)} <= held:
        return BoostedTrees(trees)
    from pyspark.ml.functions import vector_to_array

    scored = model.transform(kept.where("part = 0")).select("label", vector_to_array("probability")[1].alias("features"))
    curve = IsotonicRegression().fit(scored)
    points = dict(zip(map(float, curve.boundaries), map(float, curve.predictions)))  # one probability for a score
    return BoostedTrees(trees, tuple(sorted(points.items())))
