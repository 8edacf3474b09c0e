"""Classification metrics as DataFrames.

Counts are global aggregates (partial aggregation map-side).  Exact ROC AUC and
ROC curves first collapse rows to one per distinct score, then use the sliced
prefix scan of :mod:`sieve.operators.ordered`, so no step runs the whole table
through one task.  Undefined metrics (empty sets, a missing class) are null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sieve.operators.ordered import prefix_totals


def _is_pos(label: str) -> Column:
    return F.col(label) == 1


def _is_neg(label: str) -> Column:
    return F.col(label) == 0


def accuracy(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: n, n_correct, accuracy (null when n is 0)."""
    return scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col(label) == F.col(prediction)).alias("n_correct"),
    ).select("n", "n_correct", F.try_divide(F.col("n_correct"), F.col("n")).cast("double").alias("accuracy"))


def confusion_matrix(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Four rows (label, prediction, n) for the binary classes, zeros included."""
    cells = [(a, b) for a in (0, 1) for b in (0, 1)]
    counts = [
        F.struct(
            F.lit(a).alias("label"),
            F.lit(b).alias("prediction"),
            F.count_if((F.col(label) == a) & (F.col(prediction) == b)).alias("n"),
        )
        for a, b in cells
    ]
    return scored.agg(F.array(*counts).alias("m")).select(F.inline("m"))


def score_groups(scored: DataFrame, score: str, label: str, by: Sequence[str] = ()) -> DataFrame:
    """One row per group and distinct score: score (double), p (positives), n (negatives)."""
    return (
        scored.where(F.col(score).isNotNull() & F.col(label).isNotNull())
        .groupBy(*by, F.col(score).cast("double").alias("score"))
        .agg(F.count_if(_is_pos(label)).alias("p"), F.count_if(_is_neg(label)).alias("n"))
    )


def _ranked_groups(scored: DataFrame, score: str, label: str, n_slices: int | None, by: Sequence[str] = ()) -> DataFrame:
    groups = score_groups(scored, score, label, by)
    # Quantile cut points read the groups once more; a reliable checkpoint keeps
    # the (possibly expensive) scoring from running twice and cuts lineage.
    groups = groups.checkpoint(eager=True)
    return prefix_totals(groups, "score", ["p", "n"], n_slices, by)


def exact_auc(
    scored: DataFrame, score: str, label: str, n_slices: int | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """One row per ``by`` group (one row without groups): n_pos, n_neg, auc.

    auc is the probability that a random positive scores above a random
    negative, ties counted one half; null when either class is absent.
    """
    ranked = _ranked_groups(scored, score, label, n_slices, by)
    if by:
        return ranked.groupBy(*by).agg(
            F.sum("p").cast("bigint").alias("n_pos"),
            F.sum("n").cast("bigint").alias("n_neg"),
            F.sum(F.col("p") * (F.col("n_before") + F.col("n") / 2.0)).alias("_u"),
        ).select(
            *by,
            "n_pos",
            "n_neg",
            F.try_divide(F.col("_u"), F.col("n_pos").cast("double") * F.col("n_neg")).cast("double").alias("auc"),
        )
    return ranked.agg(
        F.sum("p").cast("bigint").alias("n_pos"),
        F.sum("n").cast("bigint").alias("n_neg"),
        F.sum(F.col("p") * (F.col("n_before") + F.col("n") / 2.0)).alias("_u"),
    ).select(
        F.coalesce(F.col("n_pos"), F.lit(0)).cast("bigint").alias("n_pos"),
        F.coalesce(F.col("n_neg"), F.lit(0)).cast("bigint").alias("n_neg"),
        F.try_divide(F.col("_u"), F.col("n_pos").cast("double") * F.col("n_neg")).cast("double").alias("auc"),
    )


def roc_points(scored: DataFrame, score: str, label: str, n_slices: int | None = None) -> DataFrame:
    """Per distinct score s: tpr and fpr of the rule ``score >= s``."""
    ranked = _ranked_groups(scored, score, label, n_slices)
    n_pos = ranked.select(F.sum("p")).scalar()
    n_neg = ranked.select(F.sum("n")).scalar()
    return ranked.select(
        "score",
        F.try_divide(n_pos - F.col("p_before"), n_pos).cast("double").alias("tpr"),
        F.try_divide(n_neg - F.col("n_before"), n_neg).cast("double").alias("fpr"),
    )


def binned_auc(scored: DataFrame, score: str, label: str, bins: int = 1000) -> float | None:
    """ROC AUC from at most ``bins`` score groups, as MLlib's evaluator computes it.

    ``bins = 0`` gives the exact value.  Returns None when a class is absent.
    """
    data = scored.where(F.col(score).isNotNull() & F.col(label).isNotNull()).select(
        F.col(score).cast("double").alias("score"), F.col(label).cast("double").alias("label")
    )
    counts = data.agg(F.count_if(F.col("label") == 1).alias("p"), F.count_if(F.col("label") == 0).alias("n")).first()
    if not counts or counts["p"] == 0 or counts["n"] == 0:
        return None
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="score", labelCol="label", metricName="areaUnderROC", numBins=bins
    )
    return float(evaluator.evaluate(data))


def threshold_metrics(
    scored: DataFrame, score: str, label: str, thresholds: Sequence[float], by: Sequence[str] = ()
) -> DataFrame:
    """Per threshold t (predict 1 when score >= t): tp, fp, tn, fn, precision, recall, f1.

    With ``by``, one set of rows per group, still from a single aggregation.
    """
    s, pos, neg = F.col(score), _is_pos(label), _is_neg(label)
    rows = [
        F.struct(
            F.lit(float(t)).alias("threshold"),
            F.count_if((s >= t) & pos).alias("tp"),
            F.count_if((s >= t) & neg).alias("fp"),
            F.count_if((s < t) & neg).alias("tn"),
            F.count_if((s < t) & pos).alias("fn"),
        )
        for t in thresholds
    ]
    if by:
        counts = scored.groupBy(*by).agg(F.array(*rows).alias("m")).select(*by, F.inline("m"))
    else:
        counts = scored.agg(F.array(*rows).alias("m")).select(F.inline("m"))
    precision = F.try_divide(F.col("tp"), F.col("tp") + F.col("fp")).cast("double")
    recall = F.try_divide(F.col("tp"), F.col("tp") + F.col("fn")).cast("double")
    with_pr = counts.select("*", precision.alias("precision"), recall.alias("recall"))
    f1 = F.try_divide(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))
    return with_pr.select("*", f1.cast("double").alias("f1"))


def calibration_bins(scored: DataFrame, probability: str, label: str, n_bins: int = 10) -> DataFrame:
    """Per non-empty probability bin [b/n, (b+1)/n): n, mean_prob, pos_rate."""
    b = F.least(F.floor(F.col(probability) * n_bins), F.lit(n_bins - 1)).cast("int")
    return scored.groupBy(b.alias("bin")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.col(probability)).cast("double").alias("mean_prob"),
        F.avg(_is_pos(label).cast("double")).alias("pos_rate"),
    )
