from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.sql import functions as F

from sieve.operators import models
from sieve.operators.text_models import fit_text_models, score_text
from sieve.plans import census, risk, text
from sieve.sources.tables import COMMENT_LABELS


def _training_arrays(spark, tables_dir):
    train, _ = risk.split_features(spark, tables_dir)
    rows = train.select(F.col("features"), "label").collect()
    x = np.array([r.features.toArray() for r in rows])
    y = np.array([r.label for r in rows])
    return x, y


def _coefs(df):
    got = {r.term: r.coefficient for r in df.collect()}
    return got["intercept"], np.array([got[f] for f in risk.RISK_FEATURES])


def test_logistic_fits_reach_their_optimum(spark, sf001):
    x, y = _training_arrays(spark, sf001)
    std = x.std(axis=0, ddof=1)
    for reg, query in ((0.0, risk.logreg_fit), (0.1, risk.logreg_l2_fit)):
        b, w = _coefs(query(spark, sf001))
        p = 1.0 / (1.0 + np.exp(-(x @ w + b)))
        grad_w = x.T @ (p - y) / len(y) + reg * std**2 * w
        grad_b = np.mean(p - y)
        # Gradient per standardised unit: near zero at the minimiser.
        assert np.max(np.abs(grad_w * std)) < 1e-5
        assert abs(grad_b) < 1e-5


def test_risk_report_laws(spark, sf0001):
    row = risk.risk_model_report(spark, sf0001).first()
    assert row.n_train + row.n_test == row.n_clean <= row.n_raw
    assert row.accuracy is None or 0.0 <= row.accuracy <= 1.0
    ranking = risk.risk_factor_ranking(spark, sf0001).collect()
    assert sorted(r.rank for r in ranking) == list(range(1, 7))
    assert all(math.isclose(r.odds_ratio, math.exp(r.coefficient)) for r in ranking)


def test_tree_leaves_account_for_every_training_row(spark, sf001):
    prepared = census.prepare(spark, sf001)
    leaves = census.decision_tree_fit(spark, sf001).collect()
    train = prepared.train
    n_train = train.count()
    n_pos = prepared.label.transform(train).where(F.col("label") == 1).count()
    assert sum(r.n_rows for r in leaves) == n_train
    assert sum(r.n_pos for r in leaves) == n_pos
    assert all(r.n_rows >= 1 and r.depth <= 5 for r in leaves)
    assert all(r.prediction == (1.0 if 2 * r.n_pos > r.n_rows else 0.0) for r in leaves)


def test_forest_shape_and_importance(spark, sf0001):
    trees = census.random_forest_fit(spark, sf0001).collect()
    assert len(trees) == 10
    assert all(t.depth <= 5 and t.n_nodes == 2 * t.n_leaves - 1 for t in trees)
    imp = census.forest_feature_importance(spark, sf0001).collect()
    assert len(imp) == 14
    assert math.isclose(sum(r.importance for r in imp), 1.0, rel_tol=1e-9)
    assert all(r.importance >= 0 for r in imp)


def test_tree_refuses_more_categories_than_bins(spark):
    df = spark.createDataFrame([(f"v{i % 60}", float(i % 2)) for i in range(600)], "c string, label double")
    indexed = StringIndexer(inputCol="c", outputCol="ci").fit(df).transform(df)
    data = VectorAssembler(inputCols=["ci"], outputCol="features").transform(indexed)
    with pytest.raises(Exception):
        models.decision_tree(max_bins=50).fit(data)


def test_chain_laws_and_reload(spark, sf0001):
    scored = census.chain_fit_predict(spark, sf0001).collect()
    for r in scored:
        assert math.isclose(r.probability, 1.0 / (1.0 + math.exp(-r.margin)), rel_tol=1e-9)
        assert r.prediction == (1.0 if r.probability > 0.5 else 0.0)
    reloaded = census.model_save_reload(spark, sf0001).collect()
    assert len(reloaded) == len(scored)
    assert all(r.probability_before == r.probability_after for r in reloaded)


def test_text_scores_laws_and_plan(spark, sf0001):
    train = text.comments_train(spark, sf0001)
    fitted = fit_text_models(train, COMMENT_LABELS)
    test = text.comments_test(spark, sf0001)
    # Two made-up comments with the same text must score the same.
    extra = spark.createDataFrame([("x1", "same words here"), ("x2", "same words here")], test.schema)
    scored = score_text(fitted, test.unionByName(extra), COMMENT_LABELS, ["comment_id"])
    rows = scored.collect()
    assert len(rows) == test.count() + 2
    assert all(0.0 <= getattr(r, label) <= 1.0 for r in rows for label in COMMENT_LABELS)
    by_id = {r.comment_id: r for r in rows}
    assert all(getattr(by_id["x1"], label) == getattr(by_id["x2"], label) for label in COMMENT_LABELS)
    plan = scored._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "Join" not in plan


def test_subset_trial_laws(spark, sf0001):
    rows = text.text_subset_trial(spark, sf0001, n=30).collect()
    assert len(rows) == text.comments_train(spark, sf0001).count()
    assert all(0.0 <= r.proba <= 1.0 and r.prediction == (1.0 if r.proba > 0.5 else 0.0) for r in rows)


def test_census_models_beat_the_majority_class(spark, sf001):
    table = census.census_model_comparison(spark, sf001).collect()
    prepared = census.prepare(spark, sf001, from_csv=False)
    test = prepared.label.transform(prepared.test)
    n = test.count()
    majority = max(test.where(F.col("label") == 1).count(), test.where(F.col("label") == 0).count()) / n
    assert {r.model for r in table} == {"logistic", "tree", "forest"}
    assert all(r.n_test == n for r in table)
    assert all(r.accuracy > majority for r in table)


def test_flags_and_drift_laws(spark, sf0001):
    from sieve.plans import live

    flags = {t: text.flag_toxic_comments(spark, sf0001, threshold=t).collect() for t in (0.0, 0.05)}
    n_test = text.comments_test(spark, sf0001).count()
    assert len(flags[0.0]) == 6 * n_test
    high = {(r.comment_id, r.label) for r in flags[0.05]}
    assert high <= {(r.comment_id, r.label) for r in flags[0.0]}
    assert all(r.probability >= 0.05 for r in flags[0.05])
    drift = live.feed_score_drift(spark, sf0001).collect()
    for source in ("test", "feed"):
        rows = [r for r in drift if r.source == source]
        assert sorted(r.bin for r in rows) == list(range(10))
        assert math.isclose(sum(r.share for r in rows), 1.0, rel_tol=1e-12)


def test_error_by_group_covers_the_test_side(spark, sf0001):
    rows = census.census_error_by_group(spark, sf0001).collect()
    n_test = census.model_report(census.prepare(spark, sf0001), "logistic").first().n_test
    for attribute in ("sex", "race"):
        assert sum(r.n for r in rows if r.attribute == attribute) == n_test
    assert all(0.0 <= r.accuracy <= 1.0 for r in rows)


def test_reports_accept_a_staged_folder(spark, sf0001, scratch):
    folder = census.stage_census(spark, sf0001, f"{scratch}/landing")
    staged = census.census_logreg_report(spark, sf0001, staged_folder=folder).first()
    fresh = census.census_logreg_report(spark, sf0001).first()
    assert staged == fresh


def test_train_only_dictionaries_match_their_report(spark, sf001):
    prepared = census.prepare(spark, sf001, from_csv=False, train_only_dictionaries=True)
    labels = dict(zip(census.CENSUS_CATEGORIES, prepared.categories.labelsArray))
    table = census.census_train_only_indexing(spark, sf001).collect()
    for r in table:
        if r.n_train > 0:
            assert labels[r.column][r.idx] == r.value
        else:
            assert r.idx == len(labels[r.column])
    scored = census.scored_test(prepared, census.chain(prepared, census.classifier_for("logistic")))
    assert scored.count() == prepared.test.count()


def test_positive_label_can_be_named(spark, sf0001):
    default = census.prepare(spark, sf0001, from_csv=False)
    flipped = census.prepare(spark, sf0001, from_csv=False, positive_label=" <=50K")
    assert flipped.label.labelsArray[0] == [" >50K", " <=50K"]
    a = {r.row_id: r.label for r in default.label.transform(default.test).collect()}
    b = {r.row_id: r.label for r in flipped.label.transform(flipped.test).collect()}
    if default.label.labelsArray[0][1] == " >50K":
        assert all(a[k] == 1.0 - b[k] for k in a)
