"""Jobs that train or judge the text models, recounted in pandas and run twice on one folder."""

from __future__ import annotations

import pytest

from sieve.plans import census, live, text
from sieve.sources.tables import COMMENT_LABELS


@pytest.fixture(scope="module")
def verdicts(spark, sf0001):
    """The current verdict of every reviewed comment that occurs in the feed."""
    read = lambda name: spark.read.parquet(f"{sf0001}/{name}.parquet").toPandas()
    reviews = read("review_labels").drop_duplicates("review_id").sort_values(["reviewed_at", "review_id"])
    latest = reviews.drop_duplicates("comment_id", keep="last")
    return latest[latest["comment_id"].isin(read("comment_feed")["comment_id"])]


def test_online_evaluation_counts_every_current_verdict(spark, sf0001, verdicts):
    found = {r.label: r for r in live.online_eval_feed(spark, sf0001).collect()}
    for label in COMMENT_LABELS:
        assert found[label].n == verdicts[label].notna().sum()
        assert found[label].n_pos == (verdicts[label] == 1).sum()
        assert 0 <= found[label].accuracy <= 1


def test_retraining_adds_the_reviewed_comments_and_runs_again(spark, sf0001, scratch, verdicts):
    labelled = spark.read.parquet(f"{sf0001}/comments_train.parquet").toPandas()
    for _ in range(2):
        found = {r.label: r for r in live.retrain_with_reviews(spark, sf0001, scratch).collect()}
        for label in COMMENT_LABELS:
            assert found[label].n_train == len(labelled) + verdicts[label].notna().sum()
            assert found[label].n_pos == labelled[label].sum() + (verdicts[label] == 1).sum()


def test_saved_scores_and_models_do_not_block_the_next_run(spark, sf0001, scratch):
    n = spark.read.parquet(f"{sf0001}/comments_test.parquet").count()
    for _ in range(2):
        assert text.text_multilabel_scores(spark, sf0001, f"{scratch}/scores").count() == n
        both = census.model_save_reload(spark, sf0001, f"{scratch}/chain")
        assert both.where("abs(probability_before - probability_after) > 1e-12").count() == 0 < both.count()
