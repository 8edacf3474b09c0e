"""Joining rows with other tables by key: skewed keys, and keys that few rows share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Keys are told apart by this many hash buckets, one bit each.
BUCKETS = 1 << 22


def looked_up(rows: DataFrame, table: DataFrame, keys: list[str], weight: str, frequent: int, small: Column | None = None) -> DataFrame:
    """The inner join of ``rows`` and ``table`` on ``keys``, whatever the share of one key.

    The ``frequent`` rows of the table with the largest ``weight`` are broadcast, so a common
    key burdens no single task; all other keys are shuffled.  ``small`` tells which rows of
    the table may be broadcast, where their size isn't bounded anyway.
    """
    fit = table if small is None else table.where(small)
    common = F.broadcast(fit.orderBy(F.desc(weight), *keys).limit(frequent))
    return rows.join(common, keys).unionByName(rows.join(common, keys, "left_anti").join(table, keys))


def split_by_key(rows: DataFrame, key: Column, wanted: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows`` in two parts: those whose key may be among the ``wanted`` ones (one column), and those whose key isn't.

    The hashes of all wanted keys are broadcast as one bitmap of at most a few megabytes,
    however many there are.  Only the first part, which has a few others too, need be joined.
    """
    bucket = lambda value: F.pmod(F.xxhash64(value), F.lit(BUCKETS))
    word = lambda value: F.shiftright(bucket(value), 6)
    bit = lambda value: (bucket(value) % 64).cast("int")
    listed = F.col(wanted.columns[0])
    bitmap = wanted.groupBy(word(listed).alias("_word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), bit(listed))).alias("_bits")
    )
    told = rows.withColumn("_word", word(key)).withColumn("_bit", bit(key)).join(F.broadcast(bitmap), "_word", "left")
    maybe = F.coalesce(F.bit_get("_bits", F.col("_bit")) == 1, F.lit(False))
    return told.where(maybe).select(rows.columns), told.where(~maybe).select(rows.columns)
