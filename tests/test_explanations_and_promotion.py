"""Explained flags, the promotion of refitted models, the backlog, and heart-risk scores."""

from __future__ import annotations

import datetime as dt
import math
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.ml import PipelineModel

from sieve.functions.splits import keyed_split
from sieve.operators import models
from sieve.operators.significance import estimable, logistic_significance
from sieve.operators.text_models import fit_text_models
from sieve.plans import backlog, explanations, promotion, risk, risk_scores, text
from sieve.sources.tables import COMMENT_LABELS


def test_contributions_and_intercept_give_the_probability(spark):
    # Invented comments: "bad" decides the label.
    rows = [(f"c{i}", f"word{i % 7} {'bad bad' if i % 3 == 0 else 'good'} day", int(i % 3 == 0), int(i % 2)) for i in range(60)]
    train = spark.createDataFrame(rows, "comment_id string, comment_text string, toxic int, odd int")
    fitted = fit_text_models(train, ["toxic", "odd"])
    comments = spark.createDataFrame([("a", "Bad  day BAD"), ("b", "good day"), ("c", None), ("d", "unseen\tbad")], "comment_id string, comment_text string")
    found = explanations.explained_flags(fitted, comments, ["toxic", "odd"], 0.3).collect()
    scored = fitted.transform(comments.fillna("")).select("comment_id", *(models.vector_slot(f"{c}_probability", 1).alias(c) for c in ("toxic", "odd")))
    probability = {(r.comment_id, c): r[c] for r in scored.collect() for c in ("toxic", "odd")}
    flags = defaultdict(list)
    for r in found:
        flags[r.comment_id, r.label].append(r)
    assert set(flags) == {k for k, p in probability.items() if p >= 0.3} and ("a", "toxic") in flags
    intercepts = dict(zip(("toxic", "odd"), (m.intercept for m in fitted.stages[3:])))
    for (comment, label), parts in flags.items():
        odds = parts[0].log_odds
        assert {p.log_odds for p in parts} == {odds}
        assert 1 / (1 + math.exp(-odds)) == pytest.approx(probability[comment, label], rel=1e-9)
        assert odds - sum(p.contribution for p in parts) == pytest.approx(intercepts[label], abs=1e-9)
    assert {p.token: p.n for p in flags["a", "toxic"]} == {"bad": 2, "": 1, "day": 1}
    assert max(flags["a", "toxic"], key=lambda p: p.contribution).token == "bad"


def test_each_label_keeps_the_better_model(spark, sf001, scratch, monkeypatch):
    learnt = []
    fit = promotion.fit_text_models
    monkeypatch.setattr(promotion, "fit_text_models", lambda rows, labels: (learnt.append(rows.count()), fit(rows, labels))[1])
    found = promotion.retrain_promotion_check(spark, sf001, f"{scratch}/winners").collect()
    assert [r.label for r in found] == COMMENT_LABELS
    train, test = keyed_split(promotion.reviewed_comments(spark, sf001), "comment_id", 123)
    judged = [r.asDict() for r in train.collect()]
    assert learnt == [text.comments_train(spark, sf001).count() + sum(any(r[c] is not None for c in COMMENT_LABELS) for r in judged)]
    held = test.fillna("", ["comment_text"]).checkpoint()
    for r in found:
        given = [v[r.label] for v in held.collect() if v[r.label] is not None]
        assert (r.n_test, r.n_test_pos) == (len(given), sum(given))
        assert r.promote == (r.auc_current is not None and r.auc_refitted > r.auc_current)
    # A saved winner scores by itself, and reaches the AUC that it won with.
    best = next(r for r in found if r.auc_current is not None)
    scored = PipelineModel.load(f"{scratch}/winners/{best.label}").transform(held)
    pairs = [tuple(v) for v in scored.select(best.label, models.vector_slot(f"{best.label}_probability", 1)).collect()]
    high, low = ([p for y, p in pairs if y == k] for k in (1, 0))
    auc = sum((h > l) + (h == l) / 2 for h in high for l in low) / (len(high) * len(low))
    assert auc == pytest.approx(best.auc_refitted if best.promote else best.auc_current)


def test_backlog_counts_every_day(spark):
    # Invented postings and reviews; "d" has no time, "x" never was in the feed, "c" was reviewed before it came.
    at = lambda day, hour: dt.datetime(2026, 3, day, hour)
    events = [("a", at(1, 5)), ("a", at(2, 5)), ("b", at(1, 23)), ("c", at(4, 1)), ("d", None), ("e", at(1, 0)), ("f", at(1, 1))]
    reviews = [("a", at(1, 9)), ("a", at(1, 8)), ("c", at(2, 1)), ("x", at(9, 1)), ("d", at(9, 1)), ("e", at(1, 1)), ("b", at(6, 0)), ("a", at(7, 0))]
    found = backlog.backlog(
        spark.createDataFrame(events, "comment_id string, event_time timestamp"),
        spark.createDataFrame(reviews, "comment_id string, reviewed_at timestamp"),
    )
    rows = [tuple(r) for r in found.orderBy("day").collect()]
    day = lambda n: dt.date(2026, 3, n)
    assert rows == [
        (day(1), 4, 2, 2, 2.0), (day(2), 0, 0, 2, None), (day(3), 0, 0, 2, None), (day(4), 1, 1, 2, 0.0), (day(5), 0, 0, 2, None), (day(6), 0, 1, 1, 97.0),
    ]
    none = spark.createDataFrame([], "comment_id string, event_time timestamp, reviewed_at timestamp")
    assert backlog.backlog(none.drop("reviewed_at"), none.drop("event_time")).count() == 0


def test_backlog_medians_match_a_recount(spark, sf0001):
    read = lambda name: spark.read.parquet(f"{sf0001}/{name}.parquet").toPandas()
    posted = read("comment_feed").groupby("comment_id")["event_time"].min().dropna()
    reviewed = read("review_labels").groupby("comment_id")["reviewed_at"].min()
    waits = defaultdict(list)
    for comment, at in posted.items():
        if comment in reviewed.index:
            first = max(at, reviewed[comment])
            waits[first.date()].append((first - at).total_seconds() / 3600)
    rows = backlog.moderation_backlog(spark, sf0001).orderBy("day").collect()
    assert {r.day: r.median_wait_hours for r in rows if r.n_first_reviews} == pytest.approx({d: statistics.median(w) for d, w in waits.items()})
    assert {r.day: r.n_posted for r in rows if r.n_posted} == Counter(at.date() for at in posted)
    assert all(b.n_waiting == a.n_waiting + b.n_posted - b.n_first_reviews for a, b in zip(rows, rows[1:]))


def test_every_patient_has_a_risk_or_its_gaps(spark, sf001):
    weights = {r.term: r.coefficient for r in risk.logreg_fit(spark, sf001).collect()}
    records = {r.record_id: r for r in risk.risk_frame(risk.parsed_records(spark, sf001)).collect()}
    found = risk_scores.patient_risk_scores(spark, sf001).collect()
    assert len(found) == len(records) > risk.clean_records(spark, sf001).count()
    for r in found:
        values = {c: records[r.record_id][c] for c in risk.RISK_FEATURES}
        assert r.missing == [c for c, v in values.items() if v is None]
        if r.missing:
            assert r.probability is None
        else:
            m = weights["intercept"] + sum(weights[c] * v for c, v in values.items())
            assert r.probability == pytest.approx(1 / (1 + math.exp(-m)), rel=1e-9)


def test_the_least_significant_factor_goes_first(spark, sf001):
    steps = risk_scores.risk_factor_selection(spark, sf001).orderBy("step").collect()
    assert [r.step for r in steps] == list(range(len(steps))) and len(steps) > 1
    train, test = keyed_split(risk.clean_records(spark, sf001), "record_id", 123)
    rows, factors = estimable(train, [c for c in train.columns if c not in ("record_id", "TenYearCHD")], "TenYearCHD")
    assert steps[0].factors == factors
    for a, b in zip(steps, steps[1:]):
        assert a.p_value >= 0.05 and b.factors == [c for c in a.factors if c != a.dropped]
    last = steps[-1]
    assert last.dropped is None and last.p_value < 0.05 or len(last.factors) == 1
    found = logistic_significance(rows, last.factors, "TenYearCHD")
    assert max(found[c][3] for c in last.factors) == pytest.approx(last.p_value)
    score = lambda r: sum(found[c][0] * r[c] for c in last.factors)
    high, low = ([score(r) for r in test.collect() if r.TenYearCHD == k] for k in (1, 0))
    auc = sum((h > l) + (h == l) / 2 for h in high for l in low) / (len(high) * len(low))
    assert last.auc == pytest.approx(auc)
