"""How many live comments wait for their first review, day by day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sieve.operators.ordered import with_positions
from sieve.plans import feed
from sieve.session import written

MICROS_PER_HOUR = 3_600_000_000


def utc_day(at: str) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(at) / 86400).cast("int"))


def median_waits(reviewed: DataFrame) -> DataFrame:
    """(day, median_wait_hours) of rows (comment_id, day, wait), exact.

    All rows are numbered in the order of day and wait, so each day's middle rows are known
    by their numbers and no task has to hold a whole day.
    """
    numbered = with_positions(reviewed, [F.asc("day"), F.asc("wait"), F.asc("comment_id")])
    days = numbered.groupBy("day").agg(F.min("position").alias("first"), F.max("position").alias("last"))
    middle = F.col("first") + F.col("last")
    bounds = days.select("day", F.floor(middle / 2).alias("low"), F.ceil(middle / 2).alias("high"))
    return (
        numbered.join(bounds, "day")
        .where(F.col("position").between(F.col("low"), F.col("high")))
        .groupBy("day")
        .agg((F.avg("wait") / MICROS_PER_HOUR).alias("median_wait_hours"))
    )


def backlog(events: DataFrame, reviews: DataFrame) -> DataFrame:
    """One row per day from the first posting on: comments posted, first reviewed and waiting at its end.

    A comment is posted with its earliest event.  A review dated before that counts as made
    at the posting; reviews of unknown comments don't count.
    """
    posts = events.groupBy("comment_id").agg(F.min("event_time").alias("posted")).where("posted IS NOT NULL")
    firsts = reviews.groupBy("comment_id").agg(F.min("reviewed_at").alias("reviewed"))
    comments = written(
        posts.join(firsts, "comment_id", "left").withColumn("reviewed", F.when(F.col("reviewed").isNotNull(), F.greatest("posted", "reviewed"))),
        "first-reviews",
    )
    waits = comments.where("reviewed IS NOT NULL").select(
        "comment_id", utc_day("reviewed").alias("day"), (F.unix_micros("reviewed") - F.unix_micros("posted")).alias("wait")
    )
    posted = comments.groupBy(utc_day("posted").alias("day")).agg(F.count(F.lit(1)).alias("n_posted"))
    reviewed = waits.groupBy("day").agg(F.count(F.lit(1)).alias("n_first_reviews"))
    span = comments.agg(
        F.min(utc_day("posted")).alias("start"), F.greatest(F.max(utc_day("posted")), F.max(utc_day("reviewed"))).alias("end")
    )
    days = span.where("start IS NOT NULL").select(F.explode(F.sequence("start", "end")).alias("day"))
    daily = days.join(posted, "day", "left").join(reviewed, "day", "left").join(median_waits(waits), "day", "left")
    daily = daily.fillna(0, ["n_posted", "n_first_reviews"])
    # One row per calendar day: small enough for a running total in one task.
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    waiting = F.sum(F.col("n_posted") - F.col("n_first_reviews")).over(so_far)
    return daily.select("day", "n_posted", "n_first_reviews", waiting.alias("n_waiting"), "median_wait_hours")


def moderation_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live comments still waiting for their first review at the end of each day, to plan moderators."""
    return backlog(feed.feed_events(spark, tables_dir, ["comment_id", "event_time"]), feed.reviews(spark, tables_dir))
