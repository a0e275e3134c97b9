"""Supervised learners on assembled feature columns, all fitted by MLlib.

Each builder returns an unfitted ``Pipeline`` that assembles ``features`` from
plain columns, so callers fit it on training rows and score any other rows with
the same code.  MLlib fits are distributed: gradients and tree statistics are
aggregated across partitions, never gathered in one task.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import (DecisionTreeClassifier, GBTClassifier, LinearSVC, LogisticRegression,
                                       MultilayerPerceptronClassifier, OneVsRest, RandomForestClassifier)
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor, GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators import vectors as V

SEED = 42


def feature_pipeline(features: list[str], model, scale: bool = False) -> Pipeline:
    """Assemble ``features`` (optionally standardised) and append ``model``."""
    stages = [VectorAssembler(inputCols=features, outputCol="raw" if scale else "features", handleInvalid="keep")]
    if scale:
        stages.append(StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True))
    return Pipeline(stages=[*stages, model])


def logistic_regression(features: list[str], label: str = "label", reg: float = 0.0, max_iter: int = 100,
                        tol: float = 1e-6) -> Pipeline:
    """Binary log-loss model; class 1 when the probability is at least 0.5."""
    return feature_pipeline(features, LogisticRegression(labelCol=label, regParam=reg, maxIter=max_iter, tol=tol,
                                                         threshold=0.5))


def multiclass_logistic(features: list[str], label: str = "label", strategy: str = "softmax", reg: float = 0.0,
                        l1_ratio: float = 0.0) -> Pipeline:
    """Softmax regression with an L1/L2 penalty, or one binary model per class (``ovr``)."""
    if strategy == "softmax":
        model = LogisticRegression(labelCol=label, family="multinomial", regParam=reg, elasticNetParam=l1_ratio)
    elif strategy == "ovr":
        model = OneVsRest(labelCol=label, classifier=LogisticRegression(regParam=reg, elasticNetParam=l1_ratio))
    else:
        raise ValueError(f"unknown strategy: {strategy}")
    return feature_pipeline(features, model, scale=True)


def linear_svm(features: list[str], n_rows: int, label: str = "label", c: float = 1.0) -> Pipeline:
    """Linear maximum-margin classifier for the objective ``|w|^2 / 2 + C * sum(hinge)``.

    MLlib minimises ``mean(hinge) + regParam * |w|^2 / 2``; dividing the first form by
    ``C * n`` shows they agree when ``regParam = 1 / (C * n)``, so the training row
    count is part of the setting.
    """
    return feature_pipeline(features, LinearSVC(labelCol=label, regParam=1.0 / (c * max(n_rows, 1))), scale=True)


def decision_tree(features: list[str], label: str = "label", task: str = "classification",
                  impurity: str | None = None, max_depth: int = 5) -> Pipeline:
    if task == "classification":
        model = DecisionTreeClassifier(labelCol=label, impurity=impurity or "gini", maxDepth=max_depth, seed=SEED)
    else:
        model = DecisionTreeRegressor(labelCol=label, impurity=impurity or "variance", maxDepth=max_depth, seed=SEED)
    return feature_pipeline(features, model)


def random_forest(features: list[str], label: str = "label", task: str = "classification", n_trees: int = 100,
                  max_depth: int = 5) -> Pipeline:
    cls = RandomForestClassifier if task == "classification" else RandomForestRegressor
    return feature_pipeline(features, cls(labelCol=label, numTrees=n_trees, maxDepth=max_depth, seed=SEED))


def boosted_trees(features: list[str], label: str = "label", task: str = "classification", n: int = 50,
                  max_depth: int = 3, lr: float = 0.1) -> Pipeline:
    cls = GBTClassifier if task == "classification" else GBTRegressor
    return feature_pipeline(features, cls(labelCol=label, maxIter=n, maxDepth=max_depth, stepSize=lr, seed=SEED))


def mlp_classifier(features: list[str], n_classes: int, hidden: tuple[int, ...] = (32,), label: str = "label",
                   max_iter: int = 200) -> Pipeline:
    """Dense network on flat features: inputs, ``hidden`` layers, one output per class."""
    layers = [len(features), *hidden, n_classes]
    return feature_pipeline(features, MultilayerPerceptronClassifier(labelCol=label, layers=layers, maxIter=max_iter,
                                                                     seed=SEED), scale=True)


def knn_regress(train: DataFrame, test: DataFrame, k: int, target: str = "target", id_col: str = "vec_id",
                vec_col: str = "embedding", metric: str = "euclidean") -> DataFrame:
    """Mean target of each test vector's ``k`` nearest training vectors (exact blocked search)."""
    nn = V.top_k_neighbours(test, train, k, metric=metric, id_col=id_col, vec_col=vec_col)
    targets = train.select(F.col(id_col).alias("cid"), F.col(target).cast("double").alias("__y"))
    return (nn.join(targets, "cid").groupBy("qid").agg(F.avg("__y").alias("prediction"))
            .withColumnRenamed("qid", id_col))
