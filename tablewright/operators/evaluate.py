"""Evaluation of predictions and inspection of fitted models.

Accuracy, error and confusion counts are aggregates over prediction tables, so
they accept any predictions (model output or a fixed rule).  Model inspection
turns the small fitted state (centres, coefficients, split rules) into rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def accuracy(label: str | Column, prediction: str | Column) -> Column:
    """Share of rows whose prediction equals the label."""
    return F.avg((_c(label).cast("double") == _c(prediction).cast("double")).cast("double"))


def error_rate(label: str | Column, prediction: str | Column) -> Column:
    """Share of rows whose prediction differs from the label (1 - accuracy)."""
    return F.lit(1.0) - accuracy(label, prediction)


def confusion_matrix(df: DataFrame, label: str, prediction: str,
                     classes: Sequence[int]) -> DataFrame:
    """Counts per (actual, predicted) over the full class grid, zero cells included.

    The grid is the ``classes`` parameter, so every cell is one conditional count
    in a single aggregation (partial per task, then merged) and zero cells need
    no join.
    """
    actual, predicted = _c(label).cast("int"), _c(prediction).cast("int")
    cells = [(a, p) for a in classes for p in classes]
    counts = df.agg(*[F.count_if((actual == a) & (predicted == p)).alias(f"_n{i}")
                      for i, (a, p) in enumerate(cells)])
    rows = F.array(*[F.struct(F.lit(a).cast("int").alias("actual"),
                              F.lit(p).cast("int").alias("predicted"),
                              F.col(f"_n{i}").cast("long").alias("n"))
                     for i, (a, p) in enumerate(cells)])
    return counts.select(F.inline(rows))


def squared_distances(features: Sequence[str], centers: Sequence[Sequence[float]]) -> Column:
    """Array of squared Euclidean distances from the row to each centre."""
    dists = []
    for center in centers:
        terms = [(F.col(f).cast("double") - F.lit(float(v))) ** 2
                 for f, v in zip(features, center)]
        total = terms[0]
        for t in terms[1:]:
            total = total + t
        dists.append(total)
    return F.array(*dists)


def nearest_center(distances: Column) -> Column:
    """0-based index of the smallest distance, ties to the lower index."""
    return F.array_position(distances, F.array_min(distances)).cast("int") - 1


def assign_clusters(df: DataFrame, features: Sequence[str],
                    centers: Sequence[Sequence[float]]) -> DataFrame:
    """Nearest centre and its squared distance for each row."""
    with_d = df.withColumn("_tw_d", squared_distances(features, centers))
    return (with_d.withColumn("cluster", nearest_center(F.col("_tw_d")))
                  .withColumn("sq_distance", F.array_min("_tw_d"))
                  .drop("_tw_d"))


def clustering_cost(assigned: DataFrame, k: int) -> DataFrame:
    """Customers and sum of squared distances per centre, empty centres included.

    One aggregation with a count and a sum per centre; ``k`` is small by nature.
    """
    cl = F.col("cluster")
    per = assigned.agg(*[F.count_if(cl == i).alias(f"_n{i}") for i in range(k)],
                       *[F.sum(F.when(cl == i, F.col("sq_distance"))).alias(f"_c{i}")
                         for i in range(k)])
    rows = F.array(*[F.struct(F.lit(i).alias("cluster"), F.col(f"_n{i}").cast("long").alias("customers"),
                              F.coalesce(F.col(f"_c{i}"), F.lit(0.0)).alias("cost"))
                     for i in range(k)])
    return per.select(F.inline(rows))


def cluster_centers(spark: SparkSession, model, features: Sequence[str]) -> DataFrame:
    """Centre coordinates of a fitted k-means model, one row per cluster."""
    rows = [(i, *[float(v) for v in c]) for i, c in enumerate(model.clusterCenters())]
    schema = "cluster int, " + ", ".join(f"{f} double" for f in features)
    return spark.createDataFrame(rows, schema)


def linear_coefficients(spark: SparkSession, model, terms: Sequence[str]) -> DataFrame:
    """Coefficients of a linear model, one row per term, then its intercept."""
    weights = [float(w) for w in model.coefficients.toArray()]
    rows = list(zip(terms, weights)) + [("intercept", float(model.intercept))]
    return spark.createDataFrame(rows, "term string, weight double")


def tree_rules(spark: SparkSession, model) -> DataFrame:
    """Learned split rules of a tree, or of a forest tree by tree, one line per node."""
    return spark.createDataFrame(
        [(number, i, text) for number, tree in enumerate(getattr(model, "trees", [model]))
         for i, text in enumerate(line for line in tree.toDebugString.splitlines() if line.strip())],
        "tree int, line int, text string")


def tree_nodes(spark: SparkSession, model) -> DataFrame:
    """The nodes of a tree, or of all trees of a forest, with continuous features.

    A splitting node sends rows with ``feature`` (1-based) up to ``threshold`` to node
    ``left`` and others to ``right``; a leaf has a ``prediction``.  Node 0 is the root.
    """
    rows = []
    for number, tree in enumerate(getattr(model, "trees", [model])):
        nodes = [(tree._call_java("rootNode"), 0)]
        for at, (node, depth) in enumerate(nodes):  # children join the end of the list
            if node.getClass().getSimpleName() == "LeafNode":
                rows.append((number, at, depth, None, None, None, None, node.prediction()))
                continue
            split, left = node.split(), len(nodes)
            rows.append((number, at, depth, split.featureIndex() + 1, split.threshold(), left, left + 1, None))
            nodes += [(node.leftChild(), depth + 1), (node.rightChild(), depth + 1)]
    return spark.createDataFrame(rows, "tree int, node int, depth int, feature int, threshold double, "
                                       "left int, right int, prediction double")
