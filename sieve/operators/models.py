"""Model fitting and model summaries on MLlib.

The solvers are MLlib's (L-BFGS logistic regression, histogram-based trees and
forests): they aggregate gradients or split statistics per partition and only
send model-sized data to the driver.  This module fixes the parameters the jobs
need and turns fitted models into small DataFrames.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
    LogisticRegression,
    LogisticRegressionModel,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sieve.session import scratch_path

# Iteration limits: the jobs' default (100) and a "trained to convergence" preset.
DEFAULT_MAX_ITER = 100
CONVERGED_MAX_ITER = 1000
CONVERGED_TOL = 1e-12


def logistic(
    features: str = "features",
    label: str = "label",
    reg_param: float = 0.0,
    max_iter: int = DEFAULT_MAX_ITER,
    tol: float = 1e-6,
) -> LogisticRegression:
    """Binary logistic regression with intercept.

    The penalty is ``(reg_param / 2) * sum((s_j * w_j)^2)`` with ``s_j`` the
    sample standard deviation of feature j (``standardization=True``); the
    intercept is never penalised.
    """
    return LogisticRegression(
        featuresCol=features,
        labelCol=label,
        regParam=reg_param,
        elasticNetParam=0.0,
        maxIter=max_iter,
        tol=tol,
        fitIntercept=True,
        standardization=True,
        family="binomial",
    )


def decision_tree(
    features: str = "features", label: str = "label", max_depth: int = 5, max_bins: int = 50, seed: int = 1234
) -> DecisionTreeClassifier:
    """Gini tree; categorical features come from the column's ML attributes."""
    return DecisionTreeClassifier(
        featuresCol=features,
        labelCol=label,
        maxDepth=max_depth,
        maxBins=max_bins,
        impurity="gini",
        minInstancesPerNode=1,
        minInfoGain=0.0,
        seed=seed,
    )


def random_forest(
    features: str = "features",
    label: str = "label",
    num_trees: int = 10,
    max_depth: int = 5,
    max_bins: int = 50,
    seed: int = 1234,
) -> RandomForestClassifier:
    """Bootstrapped Gini trees with about sqrt(#features) candidates per split."""
    return RandomForestClassifier(
        featuresCol=features,
        labelCol=label,
        numTrees=num_trees,
        maxDepth=max_depth,
        maxBins=max_bins,
        impurity="gini",
        bootstrap=True,
        subsamplingRate=1.0,
        featureSubsetStrategy="auto",
        seed=seed,
    )


def coefficient_table(spark: SparkSession, model: LogisticRegressionModel, feature_names: Sequence[str]) -> DataFrame:
    """(term, coefficient) rows: the intercept, then one weight per named feature."""
    rows = [("intercept", float(model.intercept))]
    rows += [(name, float(w)) for name, w in zip(feature_names, model.coefficients.toArray())]
    return spark.createDataFrame(rows, "term string, coefficient double")


def positive_probability(col: str = "probability") -> F.Column:
    """Class-1 probability of a 2-slot probability vector as a 32-bit float, JVM-side."""
    from pyspark.ml.functions import vector_to_array

    return vector_to_array(F.col(col))[1].cast(T.FloatType())


def vector_slot(col: str, slot: int) -> F.Column:
    """One slot of a small ML vector (probability, rawPrediction) as a double."""
    from pyspark.ml.functions import vector_to_array

    return vector_to_array(F.col(col))[slot]


def tree_nodes(spark: SparkSession, model: DecisionTreeClassificationModel) -> DataFrame:
    """The fitted tree's nodes as a DataFrame, read from the model's saved form.

    Saving writes one row per node (id, prediction, impurity, class counts,
    gain, children, split).  Trees here are at most depth 5, so the table has at
    most 63 rows.
    """
    path = scratch_path(spark, "tree")
    model.write().save(path)
    return spark.read.parquet(f"{path}/data")


def forest_tree_table(spark: SparkSession, model: RandomForestClassificationModel) -> DataFrame:
    """One row per tree: tree, depth, n_leaves, n_nodes."""
    rows = []
    for i, tree in enumerate(model.trees):
        n_nodes = int(tree.numNodes)
        rows.append((i, int(tree.depth), (n_nodes + 1) // 2, n_nodes))
    return spark.createDataFrame(rows, "tree int, depth int, n_leaves int, n_nodes int")


def feature_importance_table(spark: SparkSession, model, feature_names: Sequence[str]) -> DataFrame:
    """(feature, importance, rank): rank 1 is the largest, ties by feature name."""
    importances = model.featureImportances.toArray()
    pairs = sorted(zip(feature_names, (float(v) for v in importances)), key=lambda p: (-p[1], p[0]))
    rows = [(name, value, rank) for rank, (name, value) in enumerate(pairs, start=1)]
    return spark.createDataFrame(rows, "feature string, importance double, rank int")
