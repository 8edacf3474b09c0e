"""Training and evaluating the three workflows straight from CSV files.

The files have a header line and no key column; an empty cell is a missing value.  Text
may hold line breaks, quotes and commas.  Rows are split at random by their place in the
files, so the same files and seeds always give the same split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sieve.functions.splits import random_split
from sieve.operators import evaluation, models
from sieve.operators.cleaning import drop_null_rows
from sieve.operators.text_models import fit_text_models, score_text
from sieve.plans import census, risk, text
from sieve.sources.csv_io import read_csv_inferred, read_csv_typed, with_positions
from sieve.sources.heart import HEART_SCHEMA
from sieve.sources.tables import COMMENT_LABELS

COMMENT_CELLS = T.StructType(
    [T.StructField("comment_text", T.StringType())] + [T.StructField(label, T.LongType()) for label in COMMENT_LABELS]
)


def _sides(rows: DataFrame, seed: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """All rows, stored once, and their training and test sides."""
    split = random_split(rows, seed, position=F.col("position")).checkpoint(eager=True)
    return split, split.where("side = 'train'").drop("side"), split.where("side = 'test'").drop("side")


def _report(workflow: str, raw: DataFrame, clean: DataFrame, train: DataFrame, scored: DataFrame) -> DataFrame:
    """One row of figures; ``scored`` has label, prediction and score of every test row."""
    scored = scored.checkpoint(eager=True)
    count = lambda df: df.select(F.count(F.lit(1))).scalar()
    return evaluation.accuracy(scored).select(
        F.lit(workflow).alias("workflow"),
        count(raw).alias("n_raw"),
        count(clean).alias("n_clean"),
        count(train).alias("n_train"),
        F.col("n").alias("n_test"),
        "accuracy",
        evaluation.exact_auc(scored, "score", "label").select("auc").scalar().alias("auc"),
    )


def heart_training(spark: SparkSession, path: str, seed: int = risk.RISK_SEED) -> DataFrame:
    """The heart-risk model from study records: sixteen cells a row, bound by position; those that don't parse are missing."""
    raw = with_positions(read_csv_typed(spark, path, HEART_SCHEMA, multi_line=True))
    clean, train, test = _sides(drop_null_rows(risk.risk_frame(raw)), seed)
    fitted = models.logistic(reg_param=0.0, max_iter=risk.RISK_MAX_ITER).fit(risk.assembled(train, "position"))
    scored = fitted.transform(risk.assembled(test, "position"))
    return _report("risk", raw, clean, train, scored.withColumn("score", models.vector_slot("rawPrediction", 1)).select("label", "prediction", "score"))


def census_training(spark: SparkSession, path: str, seed: int = census.CENSUS_SEED) -> DataFrame:
    """The census income model (logistic regression) from records with inferred types."""
    raw = with_positions(read_csv_inferred(spark, path))
    clean, train, test = _sides(census.clean(raw), seed)
    prepared = census.with_dictionaries(clean, train, test)
    scored = census.scored_test(prepared, census.chain(prepared, census.classifier_for("logistic")), "position")
    return _report("census", raw, clean, train, scored.select("label", "prediction", F.col("raw1").alias("score")))


def comment_training(spark: SparkSession, path: str, label: str = "toxic", seed: int = text.TEXT_SEED) -> DataFrame:
    """One label's text model from labelled comments."""
    raw = with_positions(read_csv_typed(spark, path, COMMENT_CELLS, multi_line=True))
    rows, train, test = _sides(raw, seed)
    scored = score_text(fit_text_models(train, [label]), test, [label], [F.col(label).alias("label")], as_float=False)
    scored = scored.select("label", F.col(label).alias("score"), (F.col(label) > 0.5).cast("bigint").alias("prediction"))
    return _report("text", raw, rows, train, scored)


def training_report(spark: SparkSession, heart_csv: str, census_csv: str, comments_csv: str) -> DataFrame:
    """Rows read, kept and dealt to each side, and holdout quality, of the three workflows."""
    reports = [heart_training(spark, heart_csv), census_training(spark, census_csv), comment_training(spark, comments_csv)]
    return reports[0].unionByName(reports[1]).unionByName(reports[2])
