"""Moderators' work on the live feed: what to look at next, and which records can't be right."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sieve.operators.ordered import with_positions
from sieve.operators.text_models import score_text
from sieve.plans import feed, text
from sieve.session import scratch_path
from sieve.sources.tables import COMMENT_LABELS


def waiting_comments(versions: DataFrame, reviews: DataFrame) -> DataFrame:
    """Current versions that nobody has reviewed, or that were edited after every review."""
    last = reviews.groupBy("comment_id").agg(F.max("reviewed_at").alias("last_review"))
    edited = F.col("event_time") > F.col("last_review")
    return versions.join(last, "comment_id", "left").where(F.col("last_review").isNull() | edited).drop("last_review")


def moderation_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live comments waiting for a moderator, those most probably toxic in any way first."""
    events = feed.feed_events(spark, tables_dir, ["comment_id", "event_time", "thread_id", "author_id", "comment_text"])
    waiting = waiting_comments(feed.current_versions(events), feed.reviews(spark, tables_dir))
    kept = ["comment_id", "event_id", "thread_id", "comment_text"]
    scored = score_text(text.fit_all_labels(spark, tables_dir), waiting, COMMENT_LABELS, kept)
    top = F.greatest(*COMMENT_LABELS)
    ranked = scored.select(
        *kept,
        F.coalesce(*(F.when(F.col(label) == top, F.lit(label)) for label in COMMENT_LABELS)).alias("top_label"),
        top.alias("top_probability"),
    )
    return with_positions(ranked, [F.desc("top_probability"), F.asc("comment_id")]).select(
        "position", *kept, "top_label", "top_probability"
    )


def _variants(rows: DataFrame, key: str, columns: list) -> DataFrame:
    """Per key with more than one combination of ``columns``: the key as text and its number of rows.

    A null equals another null.  Copies are counted before the shuffle, so a key with many
    of them is no heavier than others.
    """
    combined = rows.groupBy(key, *columns).agg(F.count(F.lit(1)).alias("n"))
    found = combined.groupBy(key).agg(F.count(F.lit(1)).alias("variants"), F.sum("n").alias("n_rows"))
    return found.where("variants > 1").select(F.col(key).cast("string").alias("id"), "n_rows")


def contradictions(events: DataFrame, reviews: DataFrame) -> DataFrame:
    """(rule, id, n_rows) for every id of the feed or the reviews that breaks a rule.

    delivery_conflict: deliveries of an event differ in more than their arrival.
    comment_moved: a comment's versions differ in thread or author.
    unknown_comment: a review of a comment that never was in the feed.
    review_before_post: a review earlier than its comment's first known posting.
    """
    digest = F.sha2("comment_text", 256).alias("text_digest")
    moved = _variants(events, "comment_id", ["thread_id", "author_id"])
    conflicts = _variants(events, "event_id", ["comment_id", "thread_id", "author_id", "event_time", digest])
    posts = events.groupBy("comment_id").agg(F.min("event_time").alias("posted"), F.lit(True).alias("known"))
    judged = (
        reviews.groupBy("review_id", "comment_id", "reviewed_at")
        .agg(F.count(F.lit(1)).alias("n"))
        .join(posts, "comment_id", "left")
        .groupBy(F.col("review_id").cast("string").alias("id"))
        .agg(
            F.sum("n").alias("n_rows"),
            F.bool_or(F.col("known").isNull()).alias("unknown_comment"),
            F.coalesce(F.bool_or(F.col("reviewed_at") < F.col("posted")), F.lit(False)).alias("review_before_post"),
        )
    )
    broken = F.explode(F.array_compact(F.array(*(F.when(F.col(r), F.lit(r)) for r in ("unknown_comment", "review_before_post")))))
    named = lambda rule, found: found.select(F.lit(rule).alias("rule"), "id", "n_rows")
    return named("delivery_conflict", conflicts).unionByName(named("comment_moved", moved)).unionByName(
        judged.select(broken.alias("rule"), "id", "n_rows")
    )


def feed_integrity_audit(spark: SparkSession, tables_dir: str, quarantine: str | None = None) -> DataFrame:
    """Find events and reviews that contradict each other and put their rows into quarantine.

    ``quarantine`` (a fresh folder below the checkpoint root by default; it must not exist
    yet) gets the findings and, as tables comment_feed and review_labels, all rows of the
    ids found, ready to be left out before models are refitted.  Returns the findings.
    """
    folder = quarantine or scratch_path(spark, "quarantine")
    events, reviews = feed.feed(spark, tables_dir), feed.reviews(spark, tables_dir)
    contradictions(events, reviews).write.parquet(f"{folder}/findings")
    found = spark.read.parquet(f"{folder}/findings")

    def ids(*rules: str) -> DataFrame:
        return found.where(F.col("rule").isin(*rules)).select(F.col("id").alias("_id")).distinct()

    by_event = events.join(ids("delivery_conflict"), F.col("event_id").cast("string") == F.col("_id"), "left_semi")
    by_comment = events.join(ids("comment_moved"), F.col("comment_id") == F.col("_id"), "left_semi")
    rest = by_comment.join(ids("delivery_conflict"), F.col("event_id").cast("string") == F.col("_id"), "left_anti")
    by_event.unionByName(rest).write.parquet(f"{folder}/comment_feed")
    wrong = ids("unknown_comment", "review_before_post")
    reviews.join(wrong, F.col("review_id").cast("string") == F.col("_id"), "left_semi").write.parquet(f"{folder}/review_labels")
    return found
