"""TF-IDF text features and per-label logistic models.

Features: lower-case whitespace tokens (MLlib ``Tokenizer``), raw counts in
2^18 hash buckets (``HashingTF``: MurmurHash3 x86-32 of the UTF-8 bytes, seed
42), weighted by ``IDF`` fitted on the training text.  Everything runs in the
JVM; sparse vectors are read through ``unwrap_udt`` and never densified.

Models: one binary L2 logistic regression per label over the shared features.
The feature table is computed once, checkpointed (lineage cut, survives lost
executors) and persisted, and the label models are fitted concurrently from
driver threads so the cluster runs several fits at once.  The fitted featurizer
and all label models form one ``PipelineModel`` that scores any table with a
text column in a single pass: no per-label joins, one output row per input row.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import IDF, HashingTF, Tokenizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sieve.operators import models
from sieve.operators.cleaning import fill_null_text

NUM_BUCKETS = 1 << 18
TEXT_REG_PARAM = 0.1


def tokenizer(text_col: str = "comment_text", out: str = "tokens") -> Tokenizer:
    """Lower-case, split at each single space, tab, newline, vertical tab, form feed
    or carriage return; leading and repeated separators give empty tokens,
    trailing ones are dropped."""
    return Tokenizer(inputCol=text_col, outputCol=out)


def hashing(tokens: str = "tokens", out: str = "tf", num_buckets: int = NUM_BUCKETS) -> HashingTF:
    return HashingTF(inputCol=tokens, outputCol=out, numFeatures=num_buckets, binary=False)


def featurizer(text_col: str = "comment_text", num_buckets: int = NUM_BUCKETS) -> Pipeline:
    return Pipeline(
        stages=[
            tokenizer(text_col, "tokens"),
            hashing("tokens", "tf", num_buckets),
            IDF(inputCol="tf", outputCol="features", minDocFreq=0),
        ]
    )


def tokens_of(df: DataFrame, text_col: str = "comment_text", out: str = "tokens") -> DataFrame:
    """Append the token list of ``text_col`` (null text counts as empty)."""
    filled = df.withColumn("_text", F.coalesce(F.col(text_col), F.lit("")))
    return tokenizer("_text", out).transform(filled).drop("_text")


def sparse_entries(vector_col: str) -> Column:
    """Array of (index, value) structs of a sparse ML vector, read without densifying."""
    v = F.unwrap_udt(F.col(vector_col))
    return F.arrays_zip(v["indices"].alias("index"), v["values"].alias("value"))


def bucket_of_tokens(df: DataFrame, token_col: str, out: str = "bucket", num_buckets: int = NUM_BUCKETS) -> DataFrame:
    """Append the hash bucket of each row's token (same hash as the features)."""
    with_one = df.withColumn("_one", F.array(F.col(token_col)))
    hashed = hashing("_one", "_one_tf", num_buckets).transform(with_one)
    return hashed.withColumn(out, F.unwrap_udt(F.col("_one_tf"))["indices"][0]).drop("_one", "_one_tf")


# Label models trained at once.  Each fit holds about 60 MB of optimiser state on
# the driver for 2^18 buckets.
PARALLEL_FITS = 3


def output_col(label: str) -> str:
    return f"{label}_probability"


def fit_text_models(
    train: DataFrame,
    labels: Sequence[str],
    text_col: str = "comment_text",
    reg_param: float = TEXT_REG_PARAM,
    max_iter: int = models.DEFAULT_MAX_ITER,
    max_parallel_fits: int = PARALLEL_FITS,
) -> PipelineModel:
    """Fit IDF once on the training text, then one logistic model per label.

    Null text is treated as empty.  Labels never share a model.  Up to
    ``max_parallel_fits`` label models train at once.
    """
    train = fill_null_text(train, [text_col])
    feat_model = featurizer(text_col).fit(train)
    # The feature table keeps the input's partitioning: every optimiser
    # iteration aggregates one 2^18-wide gradient per partition, so splitting a
    # small table further costs more than it saves.
    features = (
        feat_model.transform(train)
        .select("features", *[F.col(label).cast("double").alias(label) for label in labels])
        .checkpoint(eager=True)
        .persist(StorageLevel.MEMORY_AND_DISK)
    )

    def fit_one(label: str):
        lr = models.logistic(features="features", label=label, reg_param=reg_param, max_iter=max_iter)
        fitted = lr.fit(features.where(F.col(label).isNotNull()))
        return (
            fitted.setRawPredictionCol(f"{label}_raw")
            .setProbabilityCol(output_col(label))
            .setPredictionCol(f"{label}_prediction")
        )

    try:
        workers = min(max_parallel_fits, len(labels))
        if workers > 1 and len(labels) > 1:
            with ThreadPoolExecutor(max_workers=min(workers, len(labels))) as pool:
                label_models = list(pool.map(fit_one, labels))
        else:
            label_models = [fit_one(label) for label in labels]
    finally:
        features.unpersist()
    return PipelineModel(stages=list(feat_model.stages) + label_models)


def score_text(
    fitted: PipelineModel,
    df: DataFrame,
    labels: Sequence[str],
    keep: Sequence[str],
    text_col: str = "comment_text",
    as_float: bool = True,
) -> DataFrame:
    """``keep`` columns plus one class-1 probability per label, in one pass.

    Probabilities are 32-bit floats, as published in score tables; evaluation
    passes ``as_float=False`` to rank by the full double value.
    """
    # Score null text as empty but hand back the text as given.
    prepared = df.withColumn("_original_text", F.col(text_col)).withColumn(
        text_col, F.coalesce(F.col(text_col), F.lit(""))
    )
    scored = fitted.transform(prepared).withColumn(text_col, F.col("_original_text"))
    slot = models.positive_probability if as_float else (lambda c: models.vector_slot(c, 1))
    return scored.select(*keep, *[slot(output_col(label)).alias(label) for label in labels])
