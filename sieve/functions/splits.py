"""Keyed, partition-independent train/test assignment.

``randomSplit`` depends on partitioning and row order, so the same seed can give
different holdouts on different clusters.  Here a row's side is a pure function
of its key and a seed: the first 8 hex digits of ``md5(seed || ':' || key)``,
read as an unsigned integer, modulo 100.  Rows with equal keys always land on
the same side, and the split needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAIN_SHARE = 80


def split_bucket(key: Column, seed: int) -> Column:
    """Bucket 0..99 of a key for a seed."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % 100).cast("int")


def split_side(bucket: Column, train_share: int = TRAIN_SHARE) -> Column:
    return F.when(bucket < train_share, F.lit("train")).otherwise(F.lit("test"))


def with_split(df: DataFrame, key: str, seed: int, train_share: int = TRAIN_SHARE) -> DataFrame:
    """Append ``bucket`` and ``side`` columns."""
    bucket = split_bucket(F.col(key), seed)
    return df.withColumn("bucket", bucket).withColumn("side", split_side(F.col("bucket"), train_share))


def keyed_split(df: DataFrame, key: str, seed: int, train_share: int = TRAIN_SHARE) -> tuple[DataFrame, DataFrame]:
    """(train, test) parts of ``df``, disjoint and complete, decided by key."""
    bucket = split_bucket(F.col(key), seed)
    return df.where(bucket < train_share), df.where(bucket >= train_share)


def parquet_position() -> Column:
    """Where a row is stored: its Parquet file's name and its number in the file.

    For DataFrames just read from Parquet.  It doesn't depend on how files are cut up for
    tasks, on the size of the cluster or on the folder's path.
    """
    return F.concat_ws(":", F.col("_metadata.file_name"), F.col("_metadata.row_index"))


def random_split(df: DataFrame, seed: int, train_share: float = 0.8, position: Column | None = None) -> DataFrame:
    """``df`` with a column ``side``: 'train' for about ``train_share`` of the rows, else 'test'.

    For data without a key.  Every row is drawn by itself from the seed and its ``position``
    (by default that of a row in Parquet), so copies of a row may fall on different sides
    and the same seed gives the same split of the same files.
    """
    digest = F.md5(F.concat_ws(":", F.lit(seed), parquet_position() if position is None else position))
    draw = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / 2**32
    return df.withColumn("side", F.when(draw < train_share, "train").otherwise("test"))
