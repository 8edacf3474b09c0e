"""Session helpers: scratch folders under the cluster's checkpoint directory."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that cut lineage, stage files or keep streaming progress write below it,
    so it must be on shared storage that every executor can reach.  The library
    never invents a machine-local folder; the caller (or a test) sets it.  The
    URI scheme stays, so the folder is found whatever the default file system is.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder for "
            "checkpoints, staging and streaming progress"
        )
    return root.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh folder name below the checkpoint root, unique per call."""
    return f"{checkpoint_root(spark)}/sieve-{purpose}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to a fresh scratch table and read back, which cuts its lineage."""
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
