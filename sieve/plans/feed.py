"""Live comment feed and moderation reviews: deduplication, current versions,
current verdicts, thread and author rollups, arrival-delay reports, sketches,
and evaluation of the text models on reviewed feed comments.

The feed is redelivered (same event_id, later ingest_time), edited (new
event_id for the same comment_id) and skewed (one thread holds about a tenth of
all events, a few accounts post everywhere).  Every per-key step aggregates
with map-side combining; nothing gathers a thread's or an author's rows into
one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sieve.functions.timeutil import utc_date, utc_hour_start
from sieve.operators.versions import as_of, first_delivery, latest_per_key
from sieve.sources.tables import COMMENT_LABELS, read_table

# Sketch sizes: log2 of the HLL register count (relative error about 1.04 / 2^(k/2)).
HLL_LG_K = 14
# percentile_approx accuracy: rank error at most 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw comment feed, redeliveries included, with its declared schema."""
    return read_table(spark, tables_dir, "comment_feed")


def reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Moderation reviews with their declared schema, copies included."""
    return read_table(spark, tables_dir, "review_labels")


def dedupe_feed(df: DataFrame) -> DataFrame:
    """One row per event_id, with the first delivery's ingest_time."""
    return first_delivery(df, "event_id", "ingest_time")


def feed_events(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Deduplicated feed events; without the text unless ``columns`` names it (default: all).

    The dedupe aggregates a struct of every carried column, which the optimizer cannot
    prune afterwards.  Only the text is large.  It is compared last, so leaving it out
    changes no other column, and every caller sees the same delivery of an event.
    """
    rows = feed(spark, tables_dir)
    if columns is not None and "comment_text" not in columns:
        rows = rows.drop("comment_text")
    return dedupe_feed(rows)


def current_versions(events: DataFrame) -> DataFrame:
    """Per comment_id the version with the latest event_time (null lowest), ties to
    the larger event_id, with the number of versions."""
    return latest_per_key(
        events.select("comment_id", "event_time", "event_id", "thread_id", "author_id", "comment_text"),
        "comment_id",
        ["event_time", "event_id"],
        count_col="n_versions",
    )


def current_verdicts(review_rows: DataFrame) -> DataFrame:
    """Per comment_id the latest review (ties to the larger review_id), copies collapsed."""
    distinct = review_rows.dropDuplicates(["review_id"])
    return latest_per_key(
        distinct.select("comment_id", "reviewed_at", "review_id", "reviewer_id", *COMMENT_LABELS),
        "comment_id",
        ["reviewed_at", "review_id"],
        count_col="n_reviews",
    )


# ---------------------------------------------------------------- queries


def feed_dedupe_redeliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per event_id, keeping the first delivery and its arrival time."""
    return feed_events(spark, tables_dir)


def latest_comment_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current version of every feed comment and its number of versions."""
    return current_versions(feed_events(spark, tables_dir)).select(
        "comment_id", "event_id", "event_time", "thread_id", "author_id", "comment_text", "n_versions"
    )


def review_labels_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current verdict of every reviewed comment and its number of reviews."""
    return current_verdicts(reviews(spark, tables_dir)).select(
        "comment_id", "review_id", "reviewer_id", "reviewed_at", *COMMENT_LABELS, "n_reviews"
    )


def reviewer_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per label, the share of agreeing pairs among pairs of reviews of one comment.

    Pairs are counted, not formed: a comment with a ones and b zeros for a label
    has C(a+b, 2) pairs of which C(a, 2) + C(b, 2) agree.
    """
    distinct = reviews(spark, tables_dir).dropDuplicates(["review_id"])
    per_comment = distinct.groupBy("comment_id").agg(
        *[F.count_if(F.col(l) == 1).alias(f"{l}_1") for l in COMMENT_LABELS],
        *[F.count_if(F.col(l) == 0).alias(f"{l}_0") for l in COMMENT_LABELS],
    )

    def pairs(n):
        return n * (n - 1) / 2

    rows = []
    for l in COMMENT_LABELS:
        ones, zeros = F.col(f"{l}_1"), F.col(f"{l}_0")
        rows.append(
            F.struct(
                F.lit(l).alias("label"),
                F.sum(pairs(ones + zeros)).cast("bigint").alias("n_pairs"),
                F.sum(pairs(ones) + pairs(zeros)).cast("bigint").alias("n_agree"),
            )
        )
    return per_comment.agg(F.array(*rows).alias("r")).select(F.inline("r")).select(
        "label", "n_pairs", "n_agree", F.try_divide(F.col("n_agree"), F.col("n_pairs")).cast("double").alias("agreement")
    )


def author_review_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per author: distinct comments posted, those with a verdict, those currently toxic."""
    posted = (
        feed_events(spark, tables_dir, ["author_id", "comment_id"])
        .where(F.col("author_id").isNotNull())
        .select("author_id", "comment_id")
        .distinct()
    )
    verdicts = current_verdicts(reviews(spark, tables_dir)).select("comment_id", F.lit(True).alias("_reviewed"), "toxic")
    return posted.join(verdicts, "comment_id", "left").groupBy("author_id").agg(
        F.count(F.lit(1)).alias("n_comments"),
        F.count("_reviewed").alias("n_reviewed"),
        F.count_if(F.col("toxic") == 1).alias("n_toxic"),
    )


def hot_thread_share(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k busiest threads (ties by thread_id) with their share of all events."""
    events = feed_events(spark, tables_dir, ["thread_id"])
    counts = events.groupBy("thread_id").agg(F.count(F.lit(1)).alias("n_events"))
    # The total is summed from the per-thread counts, not recounted from events.
    total = counts.select(F.sum("n_events")).scalar()
    top = counts.orderBy(F.col("n_events").desc(), F.col("thread_id").asc()).limit(k)
    # k rows: the ranking window over them is tiny.
    w = Window.orderBy(F.col("n_events").desc(), F.col("thread_id").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "thread_id",
        "n_events",
        F.try_divide(F.col("n_events"), total).cast("double").alias("share"),
    )


def _delay_seconds() -> F.Column:
    return (F.unix_micros("ingest_time") - F.unix_micros("event_time")) / 1e6


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event-time day: events, and those arriving over 10 minutes, 1 hour, 1 day late or early."""
    events = feed_events(spark, tables_dir, ["event_time"]).where(F.col("event_time").isNotNull())
    d = _delay_seconds()
    return events.groupBy(utc_date(F.col("event_time")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count_if(d > 600).alias("n_late_10m"),
        F.count_if(d > 3600).alias("n_late_1h"),
        F.count_if(d > 86400).alias("n_late_1d"),
        F.count_if(d < 0).alias("n_early"),
    )


def thread_hourly_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per thread and UTC event-time hour: events, distinct comments, distinct authors.

    The hot thread is spread over its hours; distinct counts are planned as a
    partial aggregation on (thread, hour, value) before the final count.
    """
    events = feed_events(spark, tables_dir, ["thread_id", "event_time", "comment_id", "author_id"]).where(
        F.col("event_time").isNotNull()
    )
    return events.groupBy("thread_id", utc_hour_start(F.col("event_time")).alias("window_start")).agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count_distinct("comment_id").alias("n_comments"),
        F.count_distinct("author_id").alias("n_authors"),
    )


def approx_comment_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of feed comment length (code points)."""
    probs = [0.5, 0.9, 0.99]
    length = F.coalesce(F.char_length("comment_text"), F.lit(0))
    q = feed_events(spark, tables_dir, ["comment_text"]).agg(
        F.percentile_approx(length, probs, QUANTILE_ACCURACY).alias("q")
    )
    return q.select(F.explode(F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("p"), F.col("q").alias("chars"))).alias("r")).select(
        F.col("r.p").cast("double").alias("p"), F.col("r.chars").cast("bigint").alias("chars")
    )


def approx_distinct_authors_per_thread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HLL estimate of distinct authors per thread; mergeable sketches, exact for small sets."""
    rows = feed(spark, tables_dir)
    return rows.groupBy("thread_id").agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("author_id", HLL_LG_K)), F.lit(0)).cast("bigint").alias(
            "approx_authors"
        )
    )


def thread_toxicity_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per thread: events, distinct comments, comments with a current verdict, and the
    share of those verdicts that are toxic.

    Threads are skewed (one holds about a tenth of all events); every count is
    a grouped aggregate combined map-side, and the verdict table joins on
    comment_id, not on the thread.
    """
    events = feed_events(spark, tables_dir, ["thread_id", "comment_id"])
    per_comment = events.groupBy("thread_id", "comment_id").agg(F.count(F.lit(1)).alias("n"))
    verdicts = current_verdicts(reviews(spark, tables_dir)).select("comment_id", F.lit(True).alias("_reviewed"), "toxic")
    return per_comment.join(verdicts, "comment_id", "left").groupBy("thread_id").agg(
        F.sum("n").cast("bigint").alias("n_events"),
        F.count(F.lit(1)).alias("n_comments"),
        F.count("_reviewed").alias("n_reviewed"),
        F.count_if(F.col("toxic") == 1).alias("n_toxic"),
    ).select(
        "thread_id", "n_events", "n_comments", "n_reviewed", "n_toxic",
        F.try_divide(F.col("n_toxic"), F.col("n_reviewed")).cast("double").alias("toxic_share"),
    )


def review_label_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per label and UTC review day: distinct reviews with a verdict and the share positive.

    A moving positive share flags drift in what moderators mark (or in what the
    feed sends them), independent of any model.
    """
    distinct = reviews(spark, tables_dir).dropDuplicates(["review_id"])
    rows = [
        F.struct(F.lit(l).alias("label"), F.col(l).alias("verdict")) for l in COMMENT_LABELS
    ]
    long = distinct.select(utc_date(F.col("reviewed_at")).alias("day"), F.explode(F.array(*rows)).alias("r")).select(
        "day", "r.label", "r.verdict"
    )
    return long.where(F.col("verdict").isNotNull()).groupBy("label", "day").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.count_if(F.col("verdict") == 1).alias("n_pos"),
    ).select("label", "day", "n_reviews", "n_pos", F.try_divide(F.col("n_pos"), F.col("n_reviews")).cast("double").alias("pos_rate"))


def review_version_asof(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each review, the comment version current when it was reviewed."""
    distinct = reviews(spark, tables_dir).dropDuplicates(["review_id"]).select("review_id", "comment_id", "reviewed_at")
    versions = feed_events(spark, tables_dir, ["comment_id", "event_time"]).select("comment_id", "event_id", "event_time")
    return as_of(distinct, versions, "comment_id", "reviewed_at", "event_time", "event_id").select(
        "review_id", "comment_id", "event_id", "event_time"
    )


# ---------------------------------------------------------------- reference SQL
# DuckDB statements of what the exactly-defined feed queries return, over views
# named comment_feed and review_labels.  Tests compare the Spark jobs with them.

FEED_EVENTS_SQL = (
    "SELECT event_id, comment_id, thread_id, author_id, event_time, ingest_time, comment_text FROM ("
    "SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingest_time, comment_id, thread_id, author_id, "
    "event_time, comment_text) AS rn FROM comment_feed) WHERE rn = 1"
)

LATEST_VERSION_SQL = (
    f"WITH e AS ({FEED_EVENTS_SQL}), r AS (SELECT *, row_number() OVER (PARTITION BY comment_id "
    "ORDER BY event_time DESC NULLS LAST, event_id DESC) AS rn, count(*) OVER (PARTITION BY comment_id) AS n_versions FROM e) "
    "SELECT comment_id, event_id, event_time, thread_id, author_id, comment_text, n_versions FROM r WHERE rn = 1"
)

_LABELS = ", ".join(COMMENT_LABELS)

REVIEW_LATEST_SQL = (
    "WITH d AS (SELECT DISTINCT * FROM review_labels), r AS (SELECT *, row_number() OVER (PARTITION BY comment_id "
    "ORDER BY reviewed_at DESC, review_id DESC) AS rn, count(DISTINCT review_id) OVER (PARTITION BY comment_id) AS n_reviews FROM d) "
    f"SELECT comment_id, review_id, reviewer_id, reviewed_at, {_LABELS}, n_reviews FROM r WHERE rn = 1"
)

REVIEWER_AGREEMENT_SQL = (
    "WITH d AS (SELECT DISTINCT * FROM review_labels), p AS (SELECT "
    + ", ".join(f"a.{l} AS a_{l}, b.{l} AS b_{l}" for l in COMMENT_LABELS)
    + " FROM d a JOIN d b ON a.comment_id = b.comment_id AND a.review_id < b.review_id) "
    + " UNION ALL ".join(
        f"SELECT '{l}' AS label, count(*) FILTER (WHERE a_{l} IS NOT NULL AND b_{l} IS NOT NULL) AS n_pairs, "
        f"count(*) FILTER (WHERE a_{l} = b_{l}) AS n_agree, "
        f"(count(*) FILTER (WHERE a_{l} = b_{l})) / nullif(count(*) FILTER (WHERE a_{l} IS NOT NULL AND b_{l} IS NOT NULL), 0)::DOUBLE AS agreement FROM p"
        for l in COMMENT_LABELS
    )
)

AUTHOR_REVIEW_ROLLUP_SQL = (
    f"WITH e AS ({FEED_EVENTS_SQL}), v AS ({REVIEW_LATEST_SQL}), "
    "a AS (SELECT DISTINCT author_id, comment_id FROM e WHERE author_id IS NOT NULL) "
    "SELECT a.author_id, count(*) AS n_comments, count(v.comment_id) AS n_reviewed, "
    "count(*) FILTER (WHERE v.toxic = 1) AS n_toxic FROM a LEFT JOIN v USING (comment_id) GROUP BY a.author_id"
)

HOT_THREAD_SHARE_SQL = (
    f"WITH e AS ({FEED_EVENTS_SQL}), c AS (SELECT thread_id, count(*) AS n_events FROM e GROUP BY thread_id), "
    "r AS (SELECT *, row_number() OVER (ORDER BY n_events DESC, thread_id) AS rank FROM c) "
    "SELECT rank::INTEGER AS rank, thread_id, n_events, n_events / (SELECT count(*) FROM e)::DOUBLE AS share FROM r WHERE rank <= 10"
)

LATE_ARRIVAL_SQL = (
    f"WITH e AS (SELECT *, (epoch_us(ingest_time) - epoch_us(event_time)) / 1e6 AS d FROM ({FEED_EVENTS_SQL}) "
    "WHERE event_time IS NOT NULL) SELECT CAST(event_time AS DATE) AS day, count(*) AS n_events, "
    "count(*) FILTER (WHERE d > 600) AS n_late_10m, count(*) FILTER (WHERE d > 3600) AS n_late_1h, "
    "count(*) FILTER (WHERE d > 86400) AS n_late_1d, count(*) FILTER (WHERE d < 0) AS n_early FROM e GROUP BY day"
)

THREAD_HOURLY_VOLUME_SQL = (
    f"SELECT thread_id, date_trunc('hour', event_time) AS window_start, count(*) AS n_events, "
    f"count(DISTINCT comment_id) AS n_comments, count(DISTINCT author_id) AS n_authors "
    f"FROM ({FEED_EVENTS_SQL}) WHERE event_time IS NOT NULL GROUP BY thread_id, window_start"
)

REVIEW_VERSION_ASOF_SQL = (
    f"WITH r AS (SELECT DISTINCT review_id, comment_id, reviewed_at FROM review_labels), "
    f"e AS (SELECT * FROM ({FEED_EVENTS_SQL}) WHERE event_time IS NOT NULL), "
    "m AS (SELECT r.review_id, e.event_id, e.event_time, row_number() OVER (PARTITION BY r.review_id "
    "ORDER BY e.event_time DESC, e.event_id DESC) AS rn FROM r JOIN e ON e.comment_id = r.comment_id AND e.event_time <= r.reviewed_at) "
    "SELECT r.review_id, r.comment_id, m.event_id, m.event_time FROM r LEFT JOIN m ON m.review_id = r.review_id AND m.rn = 1"
)

REVIEW_LABEL_DRIFT_SQL = (
    "WITH d AS (SELECT DISTINCT * FROM review_labels) "
    + " UNION ALL ".join(
        f"SELECT '{l}' AS label, CAST(reviewed_at AS DATE) AS day, count(*) AS n_reviews, "
        f"count(*) FILTER (WHERE {l} = 1) AS n_pos, (count(*) FILTER (WHERE {l} = 1)) / count(*)::DOUBLE AS pos_rate "
        f"FROM d WHERE {l} IS NOT NULL GROUP BY day"
        for l in COMMENT_LABELS
    )
)

THREAD_TOXICITY_ROLLUP_SQL = (
    f"WITH e AS ({FEED_EVENTS_SQL}), v AS ({REVIEW_LATEST_SQL}), "
    "c AS (SELECT thread_id, comment_id, count(*) AS n FROM e GROUP BY thread_id, comment_id) "
    "SELECT c.thread_id, sum(c.n)::BIGINT AS n_events, count(*) AS n_comments, count(v.comment_id) AS n_reviewed, "
    "count(*) FILTER (WHERE v.toxic = 1) AS n_toxic, "
    "(count(*) FILTER (WHERE v.toxic = 1)) / nullif(count(v.comment_id), 0)::DOUBLE AS toxic_share "
    "FROM c LEFT JOIN v USING (comment_id) GROUP BY c.thread_id"
)

REFERENCE_SQL = {
    "thread_toxicity_rollup": THREAD_TOXICITY_ROLLUP_SQL,
    "review_label_drift": REVIEW_LABEL_DRIFT_SQL,
    "feed_dedupe_redeliveries": FEED_EVENTS_SQL,
    "latest_comment_version": LATEST_VERSION_SQL,
    "review_labels_latest": REVIEW_LATEST_SQL,
    "reviewer_agreement": REVIEWER_AGREEMENT_SQL,
    "author_review_rollup": AUTHOR_REVIEW_ROLLUP_SQL,
    "hot_thread_share": HOT_THREAD_SHARE_SQL,
    "late_arrival_report": LATE_ARRIVAL_SQL,
    "thread_hourly_volume": THREAD_HOURLY_VOLUME_SQL,
    "review_version_asof": REVIEW_VERSION_ASOF_SQL,
}
