"""Choosing the census forest's size and depth without touching the holdout."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sieve.functions.splits import split_bucket
from sieve.operators import evaluation, models
from sieve.plans import census
from sieve.session import written

CANDIDATES = ((10, 5), (10, 10), (30, 5), (30, 10))
FOLDS = 5
# Forests grown at once: a small one leaves most of a cluster idle.
PARALLEL_FITS = 4


def _scored(features: DataFrame, train: DataFrame, size: tuple[int, int]) -> DataFrame:
    """label and score of ``features`` by a forest of (trees, depth) grown on ``train``, scored once however often they are read."""
    forest = models.random_forest(num_trees=size[0], max_depth=size[1], seed=census.CENSUS_SEED)
    # Rows remember their node in each tree instead of going down from the root for every level; the trees are the same.
    grown = forest.setCacheNodeIds(True).fit(train)
    return written(grown.transform(features).select("label", models.vector_slot("rawPrediction", 1).alias("score")), "forest-scores")


def forest_tuning(
    spark: SparkSession, tables_dir: str, candidates: tuple[tuple[int, int], ...] = CANDIDATES, folds: int = FOLDS
) -> DataFrame:
    """Cross-validated AUC of every candidate (trees, depth), and the winner's AUC on the holdout.

    Folds are ranges of the keyed split's own buckets on the training side, so they are the
    same on every cluster.  A fold without both classes has no AUC and doesn't count.  Ties
    go to the smaller forest.
    """
    prepared = census.prepare(spark, tables_dir, from_csv=False)
    assembler = VectorAssembler(inputCols=census.ASSEMBLED_INPUTS, outputCol="features", handleInvalid="error")
    chain = PipelineModel([prepared.categories, assembler, prepared.label])
    # Indexed once for all fits.
    fold = split_bucket(F.col("row_id"), census.CENSUS_SEED) % folds
    train = chain.transform(prepared.train).select(fold.alias("fold"), "features", "label").checkpoint(eager=True)

    def validated(job: tuple[tuple[int, int], int]) -> DataFrame:
        size, held_out = job
        scored = _scored(train.where(F.col("fold") == held_out), train.where(F.col("fold") != held_out), size)
        return scored.select(F.lit(size[0]).alias("n_trees"), F.lit(size[1]).alias("max_depth"), F.lit(held_out).alias("fold"), "*")

    jobs = [(size, held_out) for size in candidates for held_out in range(folds)]
    with ThreadPoolExecutor(PARALLEL_FITS) as pool:
        scores = reduce(DataFrame.unionByName, pool.map(validated, jobs))
    per_fold = evaluation.exact_auc(scores, "score", "label", by=["n_trees", "max_depth", "fold"])
    mean = {(r.n_trees, r.max_depth): r.auc for r in per_fold.groupBy("n_trees", "max_depth").agg(F.avg("auc").alias("auc")).collect()}
    worth = lambda size: -1.0 if mean.get(size) is None else mean[size]
    best = min(candidates, key=lambda size: (-worth(size), size))
    holdout = _scored(chain.transform(prepared.test), train, best)
    reached = evaluation.exact_auc(holdout, "score", "label").first().auc
    rows = [(*size, mean.get(size), size == best, reached if size == best else None) for size in candidates]
    return spark.createDataFrame(rows, "n_trees int, max_depth int, cv_auc double, chosen boolean, test_auc double")
