"""Whether text models refitted with moderators' reviews replace the current ones."""

from __future__ import annotations

import logging

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sieve.functions.splits import keyed_split
from sieve.operators import evaluation
from sieve.operators.text_models import fit_text_models, score_text
from sieve.plans import feed, text
from sieve.session import scratch_path
from sieve.sources.tables import COMMENT_LABELS

log = logging.getLogger(__name__)

REVIEW_SEED = 123


def reviewed_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(comment_id, comment_text, a column per label): current versions of live comments with their current verdicts."""
    versions = feed.current_versions(feed.feed_events(spark, tables_dir)).select("comment_id", "comment_text")
    verdicts = feed.current_verdicts(feed.reviews(spark, tables_dir)).select("comment_id", *COMMENT_LABELS)
    return versions.join(verdicts, "comment_id")


def compared(current: PipelineModel, refitted: PipelineModel, judged: DataFrame) -> DataFrame:
    """Per label with verdicts in ``judged``: n_test, n_test_pos, auc_current and auc_refitted."""
    rows = judged.withColumnsRenamed({label: f"y_{label}" for label in COMMENT_LABELS})
    for name, fitted in (("current", current), ("refitted", refitted)):
        scored = score_text(fitted, rows, COMMENT_LABELS, rows.columns, as_float=False)
        rows = scored.withColumnsRenamed({label: f"{name}_{label}" for label in COMMENT_LABELS})
    long = text.label_rows(rows.drop("comment_text"), {"y": "y_{}", "current": "current_{}", "refitted": "refitted_{}"})
    long = long.where(F.col("y").isNotNull()).checkpoint(eager=True)
    found = long.groupBy("label").agg(F.count(F.lit(1)).alias("n_test"), F.count_if(F.col("y") == 1).alias("n_test_pos"))
    for name in ("current", "refitted"):
        auc = evaluation.exact_auc(long, name, "y", by=["label"]).select("label", F.col("auc").alias(f"auc_{name}"))
        found = found.join(auc, "label", "left")
    return found


def retrain_promotion_check(spark: SparkSession, tables_dir: str, model_root: str | None = None) -> DataFrame:
    """Compare current and refitted models on reviewed comments that neither has seen; keep each label's winner.

    The refitted models learn from the labelled comments and four fifths of the reviewed
    ones.  A refitted model is promoted only if its AUC on the rest is greater.  The winner
    of each label is saved as a pipeline of its own, ``<model_root>/<label>``, that scores any
    table with a comment_text.  ``model_root`` must not hold such folders yet; by default it
    is a fresh one below the checkpoint root.
    """
    train, test = keyed_split(reviewed_comments(spark, tables_dir).checkpoint(eager=True), "comment_id", REVIEW_SEED)
    labelled = text.comments_train(spark, tables_dir).select("comment_text", *COMMENT_LABELS)
    learnt = train.where(F.coalesce(*COMMENT_LABELS).isNotNull()).select("comment_text", *COMMENT_LABELS)
    current = text.fit_all_labels(spark, tables_dir)
    refitted = fit_text_models(labelled.unionByName(learnt), COMMENT_LABELS)
    found = {r["label"]: r for r in compared(current, refitted, test).collect()}  # at most one row per label
    root = model_root or scratch_path(spark, "promoted-models")
    rows = []
    for slot, label in enumerate(COMMENT_LABELS, start=3):
        _, n, n_pos, old, new = found.get(label, (label, 0, 0, None, None))
        promote = old is not None and new is not None and new > old
        winner = refitted if promote else current
        PipelineModel([*winner.stages[:3], winner.stages[slot]]).write().save(f"{root}/{label}")
        rows.append((label, n, n_pos, old, new, promote))
    log.info("models to score with are in %s", root)
    return spark.createDataFrame(
        rows, "label string, n_test bigint, n_test_pos bigint, auc_current double, auc_refitted double, promote boolean"
    )
