"""Moderation on the live feed: streaming scoring, windowed flag counts, the
comment-state table, score drift, online evaluation against human verdicts, and
retraining with reviewed feed comments.

Streaming jobs read the feed as a file stream from the tables folder and keep
checkpoints, tables and models below the session's checkpoint root.
"""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sieve.operators import evaluation
from sieve.operators.text_models import fit_text_models, score_text, tokens_of
from sieve.plans import feed as feed_plan
from sieve.plans import text as text_plan
from sieve.session import scratch_path
from sieve.sources.tables import COMMENT_LABELS
from sieve.streaming import feed_jobs


def trained_models(spark: SparkSession, tables_dir: str, root: str) -> PipelineModel:
    """The six text models fitted on all labelled comments, kept below ``root``.

    A restarted job finds the models it saved before, so the stream it resumes keeps
    scoring with the same ones.  A save counts once its folder is on record.
    """
    record = f"{root}/saved-models"
    found = feed_jobs.stored(spark, record, "folder string").first()
    if found:
        return PipelineModel.load(found["folder"])
    fitted = text_plan.fit_all_labels(spark, tables_dir)
    folder = f"{root}/models/{uuid.uuid4().hex[:12]}"
    fitted.write().save(folder)
    spark.createDataFrame([(folder,)], "folder string").write.mode("append").parquet(record)
    return fitted


def _feed_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_jobs.feed_stream(spark, f"{tables_dir}/comment_feed.parquet")


def stream_score_feed(spark: SparkSession, tables_dir: str, work_root: str | None = None) -> DataFrame:
    """Score every feed event once with the six text models, as a restartable stream."""
    root = work_root or scratch_path(spark, "feed-scores")
    model = trained_models(spark, tables_dir, root)
    scored = feed_jobs.scored_events(_feed_source(spark, tables_dir), model, COMMENT_LABELS, root)
    return scored.select("event_id", "comment_id", "thread_id", "event_time", *COMMENT_LABELS)


def stream_thread_flag_windows(spark: SparkSession, tables_dir: str, work_root: str | None = None) -> DataFrame:
    """Hourly per-thread event counts and toxic-flagged counts from the scored stream."""
    root = work_root or scratch_path(spark, "thread-flags")
    model = trained_models(spark, tables_dir, root)
    return feed_jobs.thread_flag_stream(_feed_source(spark, tables_dir), model, COMMENT_LABELS, root)


def comment_state_upsert(spark: SparkSession, tables_dir: str, work_root: str | None = None) -> DataFrame:
    """The comment-state table after merging the whole feed, batch by batch."""
    root = work_root or scratch_path(spark, "comment-state")
    return feed_jobs.comment_state(feed_jobs.keep_events(_feed_source(spark, tables_dir), root))


def _feed_and_test_scores(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, PipelineModel]:
    fitted = text_plan.fit_all_labels(spark, tables_dir)
    test = score_text(fitted, text_plan.comments_test(spark, tables_dir), COMMENT_LABELS, ["comment_id"])
    events = feed_plan.feed_events(spark, tables_dir, ["comment_text"])
    feed_scores = score_text(fitted, events, COMMENT_LABELS, ["event_id"])
    return test, feed_scores, fitted


def feed_score_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxic-score histograms (ten bins) of test comments and deduplicated feed events."""
    test, feed_scores, _ = _feed_and_test_scores(spark, tables_dir)
    both = test.select(F.lit("test").alias("source"), F.col("toxic").alias("p")).unionByName(
        feed_scores.select(F.lit("feed").alias("source"), F.col("toxic").alias("p"))
    )
    b = F.least(F.floor(F.col("p") * 10), F.lit(9)).cast("int")
    # All ten bins of both sources, zeros included: counts come from one
    # aggregation per source with one count per bin.
    per_bin = both.groupBy("source").agg(
        F.count(F.lit(1)).alias("total"),
        F.array(*[F.count_if(b == i) for i in range(10)]).alias("counts"),
    )
    return per_bin.select("source", "total", F.posexplode("counts").alias("bin", "n")).select(
        "source", F.col("bin").cast("int").alias("bin"), "n", F.try_divide(F.col("n"), F.col("total")).cast("double").alias("share")
    )


def online_eval_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per label: the text model on each comment's current version against its current verdict."""
    fitted = text_plan.fit_all_labels(spark, tables_dir)
    current = feed_plan.current_versions(feed_plan.feed_events(spark, tables_dir)).select("comment_id", "comment_text")
    verdicts = feed_plan.current_verdicts(feed_plan.reviews(spark, tables_dir)).select(
        "comment_id", *[F.col(l).alias(f"y_{l}") for l in COMMENT_LABELS]
    )
    # Most comments have no verdict, so join before scoring.
    judged = current.join(verdicts, "comment_id", "inner")
    joined = score_text(fitted, judged, COMMENT_LABELS, ["comment_id", *(f"y_{l}" for l in COMMENT_LABELS)]).checkpoint(eager=True)
    long = text_plan.label_rows(joined, {"y": "y_{}", "p": "{}"}).where(F.col("y").isNotNull())
    stats = long.groupBy("label").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("y") == 1).alias("n_pos"),
        F.try_divide(F.count_if((F.col("p") > 0.5).cast("int") == F.col("y")), F.count(F.lit(1))).cast("double").alias("accuracy"),
    )
    auc = evaluation.exact_auc(long, "p", "y", by=["label"]).select("label", "auc")
    return stats.join(auc, "label", "left").select("label", "n", "n_pos", "accuracy", "auc")


def retrain_with_reviews(spark: SparkSession, tables_dir: str, model_root: str | None = None) -> DataFrame:
    """Refit the six models on labelled comments plus reviewed feed comments and save them.

    A reviewed feed comment joins a label's training rows when its current
    verdict for that label is not null; its text is that of its current
    version.  IDF is fitted on all these texts together.
    """
    train = text_plan.comments_train(spark, tables_dir).select("comment_text", *COMMENT_LABELS)
    current = feed_plan.current_versions(feed_plan.feed_events(spark, tables_dir)).select("comment_id", "comment_text")
    verdicts = feed_plan.current_verdicts(feed_plan.reviews(spark, tables_dir)).select("comment_id", *COMMENT_LABELS)
    reviewed = current.join(verdicts, "comment_id", "inner").select("comment_text", *COMMENT_LABELS)
    any_verdict = F.lit(False)
    for label in COMMENT_LABELS:
        any_verdict = any_verdict | F.col(label).isNotNull()
    reviewed = reviewed.where(any_verdict)
    rows = train.unionByName(reviewed).checkpoint(eager=True)
    fitted = fit_text_models(rows, COMMENT_LABELS)
    path = f"{(model_root or scratch_path(spark, 'retrained-models')).rstrip('/')}/model-{uuid.uuid4().hex[:12]}"
    fitted.write().save(path)
    intercepts = [(label, float(stage.intercept)) for label, stage in zip(COMMENT_LABELS, fitted.stages[3:])]
    counts = rows.agg(
        F.array(
            *[
                F.struct(F.lit(l).alias("label"), F.count(F.col(l)).alias("n_train"), F.count_if(F.col(l) == 1).alias("n_pos"))
                for l in COMMENT_LABELS
            ]
        ).alias("r")
    ).select(F.inline("r"))
    intercept_map = F.create_map(*[x for label, b in intercepts for x in (F.lit(label), F.lit(b))])
    return counts.select("label", "n_train", "n_pos", intercept_map[F.col("label")].alias("intercept"))


def approx_distinct_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HLL estimate of distinct non-empty tokens in each comment table."""
    tables = {
        "comments_train": text_plan.comments_train(spark, tables_dir).select("comment_text"),
        "comments_test": text_plan.comments_test(spark, tables_dir).select("comment_text"),
        "comment_feed": feed_plan.feed_events(spark, tables_dir, ["comment_text"]).select("comment_text"),
    }
    out = None
    for name, df in tables.items():
        terms = tokens_of(df).select(F.explode("tokens").alias("token")).where(F.col("token") != "")
        row = terms.agg(
            F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("token", feed_plan.HLL_LG_K)), F.lit(0)).cast("bigint").alias("approx_distinct")
        ).select(F.lit(name).alias("table_name"), "approx_distinct")
        out = row if out is None else out.unionByName(row)
    return out
