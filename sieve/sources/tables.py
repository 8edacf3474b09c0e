"""Declared schemas of the raw tables and a reader that applies them.

Reading with a declared schema skips inference, fixes column order and types for
every job, and lets the same schema drive a streaming file source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The six moderation labels of the comment tables, in table order.
COMMENT_LABELS = ["toxic", "severe_toxic", "obscene", "threat", "insult", "identity_hate"]

COMMENTS_TRAIN_SCHEMA = T.StructType(
    [T.StructField("comment_id", T.StringType()), T.StructField("comment_text", T.StringType())]
    + [T.StructField(label, T.LongType()) for label in COMMENT_LABELS]
)

COMMENTS_TEST_SCHEMA = T.StructType(
    [T.StructField("comment_id", T.StringType()), T.StructField("comment_text", T.StringType())]
)

COMMENT_FEED_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("comment_id", T.StringType()),
        T.StructField("thread_id", T.LongType()),
        T.StructField("author_id", T.LongType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("ingest_time", T.TimestampType()),
        T.StructField("comment_text", T.StringType()),
    ]
)

REVIEW_LABELS_SCHEMA = T.StructType(
    [
        T.StructField("review_id", T.LongType()),
        T.StructField("comment_id", T.StringType()),
        T.StructField("reviewer_id", T.LongType()),
        T.StructField("reviewed_at", T.TimestampType()),
    ]
    + [T.StructField(label, T.LongType()) for label in COMMENT_LABELS]
)

# Heart-study fields and their declared types, in the positional order of the
# source CSV (the study's published column order).
HEART_FIELDS = [
    ("male", "int"),
    ("age", "int"),
    ("education", "int"),
    ("currentSmoker", "int"),
    ("cigsPerDay", "int"),
    ("BPMeds", "int"),
    ("prevalentStroke", "int"),
    ("prevalentHyp", "int"),
    ("diabetes", "int"),
    ("totChol", "int"),
    ("sysBP", "double"),
    ("diaBP", "double"),
    ("BMI", "double"),
    ("heartRate", "double"),
    ("glucose", "int"),
    ("TenYearCHD", "int"),
]

HEART_RECORDS_SCHEMA = T.StructType(
    [T.StructField("record_id", T.LongType())]
    + [T.StructField(name, T.StringType()) for name, _ in HEART_FIELDS]
)

# Census category columns in feature order, then the numeric columns.
CENSUS_CATEGORIES = [
    "workclass",
    "education",
    "marital_status",
    "occupation",
    "relationship",
    "race",
    "sex",
    "native_country",
]
CENSUS_NUMBERS = ["age", "fnlwgt", "education_num", "capital_gain", "capital_loss", "hours_per_week"]

CENSUS_RECORDS_SCHEMA = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("workclass", T.StringType()),
        T.StructField("fnlwgt", T.IntegerType()),
        T.StructField("education", T.StringType()),
        T.StructField("education_num", T.IntegerType()),
        T.StructField("marital_status", T.StringType()),
        T.StructField("occupation", T.StringType()),
        T.StructField("relationship", T.StringType()),
        T.StructField("race", T.StringType()),
        T.StructField("sex", T.StringType()),
        T.StructField("capital_gain", T.IntegerType()),
        T.StructField("capital_loss", T.IntegerType()),
        T.StructField("hours_per_week", T.IntegerType()),
        T.StructField("native_country", T.StringType()),
        T.StructField("income", T.StringType()),
    ]
)

SCHEMAS = {
    "comments_train": COMMENTS_TRAIN_SCHEMA,
    "comments_test": COMMENTS_TEST_SCHEMA,
    "comment_feed": COMMENT_FEED_SCHEMA,
    "review_labels": REVIEW_LABELS_SCHEMA,
    "heart_records": HEART_RECORDS_SCHEMA,
    "census_records": CENSUS_RECORDS_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of ``tables_dir``, with its declared schema when known."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))
