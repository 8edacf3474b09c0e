"""From raw documents to packed training sequences, stage by stage.

Each stage works on everything the one before it kept and is written as Parquet below
the session's checkpoint folder, so a lost executor costs at most the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sieve.llm import exact_dedup, language_id, mixing, near_dedup, packing
from sieve.session import written


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop null texts and those without a letter, and give unlabelled documents their language."""
    model = language_id.fit(docs, language_id.vocabulary_path(), F.lit(True))
    return language_id.with_known_language(docs, model)


def without_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each distinct text."""
    return exact_dedup.distinct_documents(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group whose five-word shingles agree to 80 percent or more."""
    return near_dedup.without_near_duplicates(docs)


def mixed_by_source(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take documents once, twice or not at all so that sources reach their target sizes."""
    return mixing.mixed_documents(docs)


def packed_into_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenize and pack the mix into training sequences of 4,096 tokens."""
    return packing.packed_sequences(docs, packing.tokenizer_path())


STAGES = [
    ("language", known_language),
    ("exact_dedup", without_copies),
    ("near_dedup", without_near_copies),
    ("mixing", mixed_by_source),
    ("packing", packed_into_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), f"pipeline-{name}")
    return docs
