"""Estimators used by the training jobs, with their settings spelled out.

Each function returns an unfitted ``pyspark.ml`` estimator configured the way the
jobs train it, so parameters are visible in one place and a seed is always given
(PySpark's default seed changes between processes).
"""

from __future__ import annotations

from collections.abc import Sequence


def logistic_regression(features: str = "features", label: str = "label", max_iter: int = 100,
                        reg: float = 0.0, threshold: float = 0.5, tol: float = 1e-6):
    """Binary logistic regression, no penalty by default."""
    from pyspark.ml.classification import LogisticRegression
    return LogisticRegression(featuresCol=features, labelCol=label, maxIter=max_iter,
                              regParam=reg, threshold=threshold, tol=tol, fitIntercept=True)


def linear_svc(features: str = "features", label: str = "label", max_iter: int = 10,
               reg: float = 0.1):
    """Hinge-loss linear SVM with an L2 penalty; labels must be 0/1."""
    from pyspark.ml.classification import LinearSVC
    return LinearSVC(featuresCol=features, labelCol=label, maxIter=max_iter, regParam=reg,
                     fitIntercept=True)


def decision_tree(features: str = "features", label: str = "label", max_depth: int = 5,
                  max_bins: int = 32, impurity: str = "gini", seed: int = 1234):
    """Classification tree."""
    from pyspark.ml.classification import DecisionTreeClassifier
    return DecisionTreeClassifier(featuresCol=features, labelCol=label, maxDepth=max_depth,
                                  maxBins=max_bins, impurity=impurity, seed=seed)


def random_forest(features: str = "features", label: str = "label", trees: int = 10,
                  max_depth: int = 4, max_bins: int = 32, impurity: str = "gini",
                  subset: str = "auto", seed: int = 1234):
    """Random forest of classification trees."""
    from pyspark.ml.classification import RandomForestClassifier
    return RandomForestClassifier(featuresCol=features, labelCol=label, numTrees=trees,
                                  maxDepth=max_depth, maxBins=max_bins, impurity=impurity,
                                  featureSubsetStrategy=subset, seed=seed)


def multilayer_perceptron(layers: Sequence[int], features: str = "features",
                          label: str = "label", block_size: int = 128, max_iter: int = 100,
                          seed: int = 1234):
    """Feed-forward classifier: sigmoid hidden layers, softmax output."""
    from pyspark.ml.classification import MultilayerPerceptronClassifier
    return MultilayerPerceptronClassifier(featuresCol=features, labelCol=label,
                                          layers=list(layers), blockSize=block_size,
                                          maxIter=max_iter, seed=seed)


def one_vs_rest(features: str = "features", label: str = "label", max_iter: int = 10,
                tol: float = 1e-6):
    """One binary logistic model per class; the highest score wins."""
    from pyspark.ml.classification import OneVsRest
    base = logistic_regression(features=features, label=label, max_iter=max_iter, tol=tol)
    return OneVsRest(classifier=base, featuresCol=features, labelCol=label)


def kmeans(features: str = "features", k: int = 3, seed: int = 1, max_iter: int = 20,
           tol: float = 1e-4):
    """k-means with Euclidean distance."""
    from pyspark.ml.clustering import KMeans
    return KMeans(featuresCol=features, k=k, seed=seed, maxIter=max_iter, tol=tol,
                  distanceMeasure="euclidean")
