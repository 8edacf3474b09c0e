from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from sieve.operators import evaluation


def _brute_auc(rows):
    pos = [s for s, y in rows if y == 1]
    neg = [s for s, y in rows if y == 0]
    if not pos or not neg:
        return None
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_auc_small_example(spark):
    df = spark.createDataFrame([(0.1, 0), (0.4, 0), (0.4, 1), (0.8, 1)], "score double, label int")
    row = evaluation.exact_auc(df, "score", "label").first()
    assert (row.n_pos, row.n_neg) == (2, 2)
    assert math.isclose(row.auc, 0.875)


def test_auc_is_null_without_both_classes(spark):
    df = spark.createDataFrame([(0.1, 1), (0.4, 1)], "score double, label int")
    assert evaluation.exact_auc(df, "score", "label").first().auc is None
    empty = df.where(F.lit(False))
    row = evaluation.exact_auc(empty, "score", "label").first()
    assert (row.n_pos, row.n_neg, row.auc) == (0, 0, None)


def test_exact_auc_and_roc_equal_brute_force_across_slices(spark):
    rng = random.Random(11)
    rows = [(round(rng.random(), 2), int(rng.random() < 0.3)) for _ in range(1500)]
    # A hot score holding a third of the rows.
    rows += [(0.5, i % 2) for i in range(750)]
    df = spark.createDataFrame(rows, "score double, label int").repartition(7)
    for slices in (1, 4, 33):
        got = evaluation.exact_auc(df, "score", "label", n_slices=slices).first().auc
        assert math.isclose(got, _brute_auc(rows), rel_tol=1e-12)
    pos = sum(y for _, y in rows)
    neg = len(rows) - pos
    points = {r.score: (r.tpr, r.fpr) for r in evaluation.roc_points(df, "score", "label", n_slices=5).collect()}
    for s in sorted(points)[::17]:
        tpr = sum(1 for x, y in rows if y == 1 and x >= s) / pos
        fpr = sum(1 for x, y in rows if y == 0 and x >= s) / neg
        assert math.isclose(points[s][0], tpr) and math.isclose(points[s][1], fpr)
    low = min(points)
    assert points[low] == (1.0, 1.0)


def test_grouped_auc(spark):
    rng = random.Random(5)
    rows = [(g, rng.random(), int(rng.random() < 0.4)) for g in ("a", "b") for _ in range(300)]
    df = spark.createDataFrame(rows, "g string, score double, label int")
    got = {r.g: r.auc for r in evaluation.exact_auc(df, "score", "label", n_slices=6, by=["g"]).collect()}
    for g in ("a", "b"):
        want = _brute_auc([(s, y) for gg, s, y in rows if gg == g])
        assert math.isclose(got[g], want, rel_tol=1e-12)


def test_binned_auc_close_to_exact(spark):
    rng = random.Random(2)
    rows = [(rng.random(), int(rng.random() < 0.5)) for _ in range(4000)]
    df = spark.createDataFrame(rows, "score double, label int")
    exact = _brute_auc(rows)
    assert abs(evaluation.binned_auc(df, "score", "label", 1000) - exact) < 0.01
    assert math.isclose(evaluation.binned_auc(df, "score", "label", 0), exact, rel_tol=1e-9)


def test_threshold_and_confusion_counts(spark):
    rows = [(9.0, 0), (10.0, 1), (12.5, 0), (13.0, 1), (14.0, 1)]
    df = spark.createDataFrame(rows, "score double, label int")
    got = {r.threshold: r for r in evaluation.threshold_metrics(df, "score", "label", [10.0, 15.0]).collect()}
    assert (got[10.0].tp, got[10.0].fp, got[10.0].tn, got[10.0].fn) == (3, 1, 1, 0)
    assert math.isclose(got[10.0].precision, 0.75) and got[10.0].recall == 1.0
    assert got[15.0].precision is None and got[15.0].f1 is None
    pred = df.withColumn("prediction", (F.col("score") >= 13).cast("int"))
    cm = {(r.label, r.prediction): r.n for r in evaluation.confusion_matrix(pred, "label", "prediction").collect()}
    assert cm == {(0, 0): 2, (0, 1): 0, (1, 0): 1, (1, 1): 2}
    acc = evaluation.accuracy(pred, "label", "prediction").first()
    assert (acc.n, acc.n_correct) == (5, 4)


def test_grouped_threshold_metrics_match_ungrouped(spark):
    rows = [("a", 0.2, 0), ("a", 0.6, 1), ("a", 0.7, 0), ("b", 0.1, 1), ("b", 0.9, 1), ("b", 0.4, 0)]
    df = spark.createDataFrame(rows, "g string, score double, label int")
    grouped = {(r.g, r.threshold): r for r in evaluation.threshold_metrics(df, "score", "label", [0.5], by=["g"]).collect()}
    for g in ("a", "b"):
        single = evaluation.threshold_metrics(df.where(F.col("g") == g), "score", "label", [0.5]).first()
        got = grouped[(g, 0.5)]
        assert (got.tp, got.fp, got.tn, got.fn) == (single.tp, single.fp, single.tn, single.fn)
        assert got.precision == single.precision and got.f1 == single.f1
