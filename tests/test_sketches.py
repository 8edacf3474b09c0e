from __future__ import annotations

from pyspark.sql import functions as F

from sieve.operators.text_models import tokens_of
from sieve.plans import feed, live, text


def test_distinct_authors_within_bounds(spark, sf001):
    approx = {r.thread_id: r.approx_authors for r in feed.approx_distinct_authors_per_thread(spark, sf001).collect()}
    exact = {
        r.thread_id: r.n
        for r in feed.feed(spark, sf001).groupBy("thread_id").agg(F.count_distinct("author_id").alias("n")).collect()
    }
    assert set(approx) == set(exact)
    for thread, n in exact.items():
        if n < 10:
            assert approx[thread] == n
        else:
            assert abs(approx[thread] - n) <= 0.05 * n


def test_distinct_terms_within_five_percent(spark, sf001):
    approx = {r.table_name: r.approx_distinct for r in live.approx_distinct_terms(spark, sf001).collect()}
    sources = {
        "comments_train": text.comments_train(spark, sf001),
        "comments_test": text.comments_test(spark, sf001),
        "comment_feed": feed.feed_events(spark, sf001, ["comment_text"]),
    }
    for name, df in sources.items():
        exact = (
            tokens_of(df.select("comment_text"))
            .select(F.explode("tokens").alias("t"))
            .where(F.col("t") != "")
            .distinct()
            .count()
        )
        assert abs(approx[name] - exact) <= 0.05 * exact


def test_length_quantiles_bracket_their_rank(spark, sf001):
    lengths = sorted(
        r.n for r in feed.feed_events(spark, sf001, ["comment_text"]).select(
            F.coalesce(F.char_length("comment_text"), F.lit(0)).alias("n")
        ).collect()
    )
    total = len(lengths)
    for row in feed.approx_comment_length_quantiles(spark, sf001).collect():
        assert row.chars in lengths
        at_most = sum(1 for v in lengths if v <= row.chars) / total
        below = sum(1 for v in lengths if v < row.chars) / total
        assert below - 0.01 <= row.p <= at_most + 0.01
