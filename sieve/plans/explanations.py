"""Why the text models flag a comment: each word's share in the log odds."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sieve.operators import models
from sieve.operators.cleaning import fill_null_text
from sieve.operators.text_models import bucket_of_tokens, output_col
from sieve.plans import text
from sieve.sources.tables import COMMENT_LABELS


def bucket_effects(spark: SparkSession, fitted: PipelineModel) -> DataFrame:
    """(bucket, effects): what one token of a bucket adds to each label's log odds.

    One row per hash bucket of the features, so its size doesn't depend on the data.
    """
    idf, label_models = fitted.stages[2], fitted.stages[3:]
    effects = np.stack([m.coefficients.toArray() for m in label_models], axis=1) * idf.idf.toArray()[:, None]
    n, width = effects.shape
    lists = pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * width), pa.array(effects.ravel()))
    return spark.createDataFrame(pa.table({"bucket": pa.array(np.arange(n, dtype=np.int32)), "effects": lists}))


def explained_flags(fitted: PipelineModel, comments: DataFrame, labels: Sequence[str], threshold: float) -> DataFrame:
    """One row per flag of a comment and distinct token: n, contribution and the flag's log_odds.

    ``labels`` are those that ``fitted`` was trained for, in that order.  A flag's
    contributions and its model's intercept add up to log_odds.
    """
    scores = F.array(
        *(
            F.struct(
                F.lit(slot).alias("slot"),
                F.lit(label).alias("label"),
                models.positive_probability(output_col(label)).alias("probability"),
                models.vector_slot(f"{label}_raw", 1).alias("log_odds"),
            )
            for slot, label in enumerate(labels)
        )
    )
    scored = fitted.transform(fill_null_text(comments, ["comment_text"]))
    flagged = scored.select("comment_id", "tokens", F.filter(scores, lambda s: s["probability"] >= threshold).alias("flags"))
    # Only flagged comments are split into tokens and shuffled.
    tokens = flagged.where(F.size("flags") > 0).select("comment_id", "flags", F.explode("tokens").alias("token"))
    counted = tokens.groupBy("comment_id", "token").agg(F.count(F.lit(1)).alias("n"), F.first("flags").alias("flags"))
    effects = F.broadcast(bucket_effects(comments.sparkSession, fitted))
    return (
        bucket_of_tokens(counted, "token")
        .join(effects, "bucket")
        .select("comment_id", "token", "n", "effects", F.inline("flags"))
        .select("comment_id", "label", "token", "n", (F.col("n") * F.get("effects", F.col("slot"))).alias("contribution"), "log_odds")
    )


def flag_explanations(spark: SparkSession, tables_dir: str, threshold: float = 0.5) -> DataFrame:
    """Every word of every flagged comment with what it adds to the flag, for moderators to see."""
    fitted = text.fit_all_labels(spark, tables_dir)
    return explained_flags(fitted, text.comments_test(spark, tables_dir), COMMENT_LABELS, threshold)
