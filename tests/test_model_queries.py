"""Model queries against figures recomputed row by row from the same tables."""

from __future__ import annotations

import collections
import hashlib
import math

import numpy as np
import pytest
from pyspark.ml.feature import HashingTF
from pyspark.sql import functions as F

from sieve.operators import models
from sieve.operators.text_models import NUM_BUCKETS, fit_text_models, score_text
from sieve.plans import census, risk, text
from sieve.sources.tables import COMMENT_LABELS


def on_train_side(key, seed: int) -> bool:
    return int(hashlib.md5(f"{seed}:{key}".encode()).hexdigest()[:8], 16) % 100 < 80


def auc_by_pairs(scores, labels) -> float | None:
    """The share of positive and negative pairs in the right order, ties half."""
    high = np.array([s for s, y in zip(scores, labels) if y == 1])
    low = np.array([s for s, y in zip(scores, labels) if y == 0])
    if not len(high) or not len(low):
        return None
    return float(((high[:, None] > low).sum() + 0.5 * (high[:, None] == low).sum()) / (len(high) * len(low)))


def bins_by_hand(pairs: list[tuple[float, float]]) -> dict:
    grouped = collections.defaultdict(list)
    for p, y in pairs:
        grouped[min(int(p * 10), 9)].append((p, y))
    return {b: (len(rows), np.mean([p for p, _ in rows]), np.mean([y for _, y in rows])) for b, rows in grouped.items()}


def cut_by_hand(pairs, threshold: float) -> tuple[int, int, int, int]:
    count = lambda above, label: sum((p >= threshold) == above and y == label for p, y in pairs)
    return count(True, 1), count(True, 0), count(False, 0), count(False, 1)


@pytest.fixture(scope="module")
def risk_scores(spark, sf001):
    """record_id to (label, probability) of the test side, from the ten-iteration coefficients."""
    clean = [r.asDict() for r in risk.clean_records(spark, sf001).collect()]
    weights = {r.term: r.coefficient for r in risk.risk_logreg_10_iterations(spark, sf001).collect()}
    margin = lambda r: weights["intercept"] + sum(weights[c] * r[c] for c in risk.RISK_FEATURES)
    return {r["record_id"]: (r["TenYearCHD"], 1 / (1 + math.exp(-margin(r)))) for r in clean if not on_train_side(r["record_id"], 123)}


def test_ten_iterations_stop_short_of_the_optimum(spark, sf001):
    train = risk.assembled(risk.clean_records(spark, sf001)).where(F.col("record_id").isin(
        [r.record_id for r in risk.clean_records(spark, sf001).collect() if on_train_side(r.record_id, 123)]
    ))
    fitted = models.logistic(max_iter=10).fit(train)
    assert fitted.summary.totalIterations <= 10
    found = [r.coefficient for r in risk.risk_logreg_10_iterations(spark, sf001).collect()]
    assert found == pytest.approx([fitted.intercept, *fitted.coefficients], rel=1e-6)


def test_risk_scores_follow_from_the_coefficients(spark, sf001, risk_scores):
    found = {r.record_id: r.proba for r in risk.positive_probability(spark, sf001).collect()}
    assert found == {key: pytest.approx(p, rel=1e-5) for key, (_, p) in risk_scores.items()}
    right = {r.record_id for r in risk.filter_columns_equal(spark, sf001).collect()}
    assert right == {key for key, (y, p) in risk_scores.items() if (p > 0.5) == y}
    bins = {r.bin: (r.n, r.mean_prob, r.pos_rate) for r in risk.calibration_deciles(spark, sf001).collect()}
    assert bins == {b: pytest.approx(v) for b, v in bins_by_hand([(p, y) for y, p in risk_scores.values()]).items()}


def test_census_scores_are_binned_and_cut_as_by_hand(spark, sf001):
    pairs = [(r.probability, r.label) for r in census.chain_fit_predict(spark, sf001).collect()]
    bins = {r.bin: (r.n, r.mean_prob, r.pos_rate) for r in census.census_calibration(spark, sf001).collect()}
    assert bins == {b: pytest.approx(v) for b, v in bins_by_hand(pairs).items()}
    for r in census.census_threshold_sweep(spark, sf001).collect():
        tp, fp, tn, fn = cut_by_hand(pairs, r.threshold)
        assert (r.tp, r.fp, r.tn, r.fn) == (tp, fp, tn, fn)
        assert r.precision == pytest.approx(tp / (tp + fp)) and r.recall == pytest.approx(tp / (tp + fn))


def test_tree_report_ranks_by_count_and_by_share(spark, sf001):
    prepared = census.prepare(spark, sf001)
    rows = census.scored_test(prepared, census.chain(prepared, census.classifier_for("tree"))).collect()
    report = census.census_tree_report(spark, sf001).first()
    by_count, by_share = (auc_by_pairs([r[c] for r in rows], [r.label for r in rows]) for c in ("raw1", "prob1"))
    assert report.auc_raw == pytest.approx(by_count) and report.auc == pytest.approx(by_share)
    assert by_count != by_share


def test_exported_tree_leads_training_rows_to_its_counts(spark, sf001):
    nodes = {r.node_id: r for r in census.tree_structure_export(spark, sf001).collect()}
    reached, positive = collections.Counter(), collections.Counter()
    prepared = census.prepare(spark, sf001, from_csv=False)
    for row in prepared.label.transform(prepared.train).collect():
        node = nodes[0]
        while True:
            reached[node.node_id] += 1
            positive[node.node_id] += int(row.label)
            if node.is_leaf:
                break
            value = row[node.feature]
            left = value in node.left_categories if node.split_kind == "categorical" else value <= node.threshold
            node = nodes[node.left_child if left else node.right_child]
    assert {i: (n.n_rows, n.n_pos) for i, n in nodes.items()} == {i: (reached[i], positive[i]) for i in nodes}


def test_tfidf_is_count_times_idf(spark, sf001):
    idf = {r.bucket: r.idf for r in text.idf_fit(spark, sf001).collect()}
    unseen = math.log(text.comments_train(spark, sf001).count() + 1)
    counts = {(r.comment_id, r.bucket): r.tf for r in text.hashing_tf(spark, sf001).collect()}
    found = {(r.comment_id, r.bucket): r.tfidf for r in text.tfidf_transform(spark, sf001).collect()}
    assert found == {(c, b): pytest.approx(tf * idf.get(b, unseen)) for (c, b), tf in counts.items()}


def test_colliding_tokens_are_those_of_one_bucket(spark, sf001):
    hashing = HashingTF(numFeatures=NUM_BUCKETS)
    tokens = {t for r in text.tokens_of(text.comments_train(spark, sf001)).select("tokens").collect() for t in r.tokens}
    buckets = collections.defaultdict(list)
    for token in tokens:
        buckets[hashing.indexOf(token)].append(token)
    found = {r.bucket: (r.n_tokens, sorted(r.tokens)) for r in text.hash_bucket_collisions(spark, sf001).collect()}
    assert found == {b: (len(ts), sorted(ts)) for b, ts in buckets.items() if len(ts) > 1}


@pytest.fixture(scope="module")
def text_scores(spark, sf001):
    """Per label the (probability, label) pairs of the comments held out, and the training comments."""
    rows = text.comments_train(spark, sf001)
    ids = [r.comment_id for r in rows.select("comment_id").distinct().collect()]
    held_out = F.col("comment_id").isin([i for i in ids if not on_train_side(i, 123)])
    train, test = rows.where(~held_out), rows.where(held_out)
    scored = score_text(fit_text_models(train, COMMENT_LABELS), test, COMMENT_LABELS, [F.col(c).alias(f"y_{c}") for c in COMMENT_LABELS], as_float=False)
    collected = scored.collect()
    return {c: [(r[c], r[f"y_{c}"]) for r in collected] for c in COMMENT_LABELS}, train


def test_text_reports_match_scores_by_hand(spark, sf001, text_scores):
    pairs, train = text_scores
    close = lambda value: None if value is None else pytest.approx(value, abs=1e-6)
    for r in text.text_holdout_report(spark, sf001).collect():
        mine = pairs[r.label]
        assert (r.n_train, r.n_test, r.n_test_pos) == (train.count(), len(mine), sum(y for _, y in mine))
        assert r.accuracy == close(np.mean([(p > 0.5) == y for p, y in mine]))
        assert r.auc == close(auc_by_pairs(*zip(*mine)))
    for r in text.text_threshold_sweep(spark, sf001).collect():
        assert (r.tp, r.fp, r.tn, r.fn) == cut_by_hand(pairs[r.label], r.threshold)
    sweep = {r.reg_param: r for r in text.text_regparam_sweep(spark, sf001, (0.1, 1.0)).collect()}
    assert sweep[0.1].auc == close(auc_by_pairs(*zip(*pairs["toxic"]))) and sweep[0.1].n_test == len(pairs["toxic"])
    assert sweep[0.1].auc != sweep[1.0].auc


def test_multilabel_fit_reports_its_own_models(spark, sf001):
    rows = text.comments_train(spark, sf001)
    fitted = fit_text_models(rows, COMMENT_LABELS)
    scored = score_text(fitted, rows, COMMENT_LABELS, [F.col(c).alias(f"y_{c}") for c in COMMENT_LABELS], as_float=False).collect()
    found = {r.label: r for r in text.multilabel_fit(spark, sf001).collect()}
    for label, stage in zip(COMMENT_LABELS, fitted.stages[3:]):
        labels = [r[f"y_{label}"] for r in scored]
        assert (found[label].n_train, found[label].n_pos) == (len(labels), sum(labels))
        assert found[label].intercept == pytest.approx(stage.intercept, rel=1e-6)
        assert found[label].train_auc == pytest.approx(auc_by_pairs([r[label] for r in scored], labels), abs=1e-9)
