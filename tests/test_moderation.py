"""The moderation queue, the feed audit and forest tuning."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from sieve.operators import models
from sieve.operators.ordered import with_positions
from sieve.plans import census, census_tuning, feed, moderation
from sieve.sources.tables import COMMENT_FEED_SCHEMA, COMMENT_LABELS, REVIEW_LABELS_SCHEMA

AT = lambda hour: dt.datetime(2026, 3, 1, hour)


def test_positions_follow_the_order_without_a_global_window(spark):
    rows = spark.range(5000).select((F.col("id") * 37 % 101).alias("score"), "id")
    numbered = with_positions(rows, [F.desc("score"), F.asc("id")], n_slices=7)
    found = [(r.score, r.id) for r in numbered.orderBy("position").collect()]
    assert found == sorted(found, key=lambda r: (-r[0], r[1]))
    assert [r.position for r in numbered.select("position").orderBy("position").collect()] == list(range(1, 5001))
    plan = numbered._jdf.queryExecution().executedPlan().toString()
    assert plan.count("SinglePartition") == 1  # only the range sizes meet in one task
    assert with_positions(rows.where("id < 0"), [F.asc("id")]).count() == 0


def test_queue_holds_unreviewed_and_edited_comments(spark, sf0001):
    queue = moderation.moderation_queue(spark, sf0001).collect()
    assert sorted(r.position for r in queue) == list(range(1, len(queue) + 1))
    last: dict = {}
    for r in feed.reviews(spark, sf0001).collect():
        last[r.comment_id] = max(last.get(r.comment_id, r.reviewed_at), r.reviewed_at)
    versions = feed.latest_comment_version(spark, sf0001).collect()
    waiting = {v.comment_id for v in versions if v.comment_id not in last or (v.event_time and v.event_time > last[v.comment_id])}
    assert {r.comment_id for r in queue} == waiting
    ranked = sorted(queue, key=lambda r: r.position)
    assert ranked == sorted(queue, key=lambda r: (-r.top_probability, r.comment_id))
    assert {r.top_label for r in queue} <= set(COMMENT_LABELS)


def test_audit_finds_each_planted_contradiction(spark, scratch):
    # Invented events and reviews: one contradiction of each kind among sound rows and copies.
    events = [
        (1, "a", 7, 1, AT(5), AT(6), "x"), (1, "a", 7, 1, AT(5), AT(9), "x"), (1, "a", 7, 1, AT(5), AT(9), "x"),
        (2, "b", 7, 2, AT(5), AT(6), "x"), (2, "b", 7, 2, AT(5), AT(7), None),
        (3, "c", 7, None, AT(5), AT(6), "x"), (4, "c", 7, 3, None, AT(6), "y"),
        (5, "d", 7, None, None, AT(6), None), (5, "d", 7, None, None, AT(8), None),
    ]
    verdict = [0] * 6
    reviews = [
        (1, "a", 1, AT(5), *verdict), (2, "gone", 1, AT(9), *verdict), (2, "gone", 1, AT(9), *verdict),
        (3, "b", 1, AT(4), *verdict), (4, "d", 1, AT(1), *verdict),
    ]
    spark.createDataFrame(events, COMMENT_FEED_SCHEMA).write.parquet(f"{scratch}/comment_feed.parquet")
    spark.createDataFrame(reviews, REVIEW_LABELS_SCHEMA).write.parquet(f"{scratch}/review_labels.parquet")
    found = moderation.feed_integrity_audit(spark, scratch, f"{scratch}/quarantine").collect()
    assert sorted(map(tuple, found)) == [
        ("comment_moved", "c", 2), ("delivery_conflict", "2", 2), ("review_before_post", "3", 1), ("unknown_comment", "2", 2),
    ]
    kept = spark.read.parquet(f"{scratch}/quarantine/comment_feed")
    assert sorted(r.event_id for r in kept.collect()) == [2, 2, 3, 4]
    assert sorted(r.review_id for r in spark.read.parquet(f"{scratch}/quarantine/review_labels").collect()) == [2, 2, 3]


def test_one_forest_is_chosen_by_cross_validation(spark, sf001, monkeypatch):
    trained = []
    scored = census_tuning._scored
    monkeypatch.setattr(census_tuning, "_scored", lambda features, train, size: (trained.append(train.count()), scored(features, train, size))[1])
    rows = census_tuning.forest_tuning(spark, sf001, candidates=((3, 2), (3, 4)), folds=3).collect()
    assert [(r.n_trees, r.max_depth) for r in rows] == [(3, 2), (3, 4)]
    (best,) = [r for r in rows if r.chosen]
    assert best.cv_auc == max(r.cv_auc for r in rows) and 0.5 < best.test_auc < 1
    assert all(r.test_auc is None for r in rows if not r.chosen)
    # Each fold is left out once per candidate, and the last fit has the whole training side.
    n_train = census.prepare(spark, sf001, from_csv=False).train.count()
    assert trained[-1] == n_train and sum(trained[:-1]) == 2 * 2 * n_train


def test_a_forest_scores_rows_once_however_often_they_are_read(spark):
    rows = [(Vectors.dense(float(i % 10), float(i % 7)), float(i % 10 > 5)) for i in range(200)]
    features = spark.createDataFrame(rows, ["features", "label"])
    scored = census_tuning._scored(features, features, (3, 4))
    # What is read again comes from a table, without the forest.
    assert "UDF" not in scored._jdf.queryExecution().toString()
    forest = models.random_forest(num_trees=3, max_depth=4, seed=census.CENSUS_SEED).fit(features)
    plain = forest.transform(features).select("label", models.vector_slot("rawPrediction", 1))
    assert sorted(map(tuple, scored.collect())) == sorted(map(tuple, plain.collect()))
