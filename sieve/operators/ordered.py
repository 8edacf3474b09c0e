"""Distributed prefix sums over an ordered column.

Exact ROC metrics need, for every distinct score, the totals over all smaller
scores.  A window ordered over the whole table would run in one task, so the
scan is split into slices of roughly equal size:

1. approximate quantiles of the order column give at most ``n_slices - 1`` cut
   points (a bounded, driver-sized list);
2. each row gets the slice its value falls in, so equal values share a slice;
3. a window partitioned by slice computes running totals inside each slice in
   parallel;
4. per-slice totals (``n_slices`` rows) are turned into slice offsets, and that
   small table is broadcast back.

Callers pre-aggregate to one row per distinct value first, so a value that
holds a third of all input rows is a single row here.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sieve.session import written

DEFAULT_SLICES = 64
# Offsets tables have at most this many rows, so broadcasting them is safe.
MAX_SLICES = 4096


def slice_count(df: DataFrame) -> int:
    spark = df.sparkSession
    configured = spark.conf.get("spark.sql.shuffle.partitions", str(DEFAULT_SLICES))
    try:
        n = int(configured)
    except ValueError:
        n = DEFAULT_SLICES
    return max(1, min(n, MAX_SLICES))


def with_slices(df: DataFrame, order_col: str, n_slices: int) -> DataFrame:
    """Append ``_slice``: equal-count ranges of ``order_col`` (nulls excluded by caller)."""
    if n_slices <= 1:
        return df.withColumn("_slice", F.lit(0.0))
    probs = [i / n_slices for i in range(1, n_slices)]
    cuts = df.approxQuantile(order_col, probs, 1.0 / (4 * n_slices))
    splits = sorted(set(float(c) for c in cuts if c is not None))
    splits = [float("-inf")] + splits + [float("inf")]
    if len(splits) < 3:
        return df.withColumn("_slice", F.lit(0.0))
    casted = df.withColumn("_order_d", F.col(order_col).cast("double"))
    return (
        Bucketizer(splits=splits, inputCol="_order_d", outputCol="_slice", handleInvalid="keep")
        .transform(casted)
        .drop("_order_d")
    )


def prefix_totals(
    df: DataFrame,
    order_col: str,
    value_cols: Sequence[str],
    n_slices: int | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Append ``<v>_before``: the sum of ``v`` over rows of the same ``by`` group
    with a smaller ``order_col``.

    ``order_col`` must be distinct per row within a group and non-null
    (pre-aggregate first).
    """
    by = list(by)
    n_slices = n_slices if n_slices is not None else slice_count(df)
    sliced = with_slices(df, order_col, n_slices)
    in_slice = Window.partitionBy(*by, "_slice").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    local = sliced.select(
        "*", *[F.coalesce(F.sum(v).over(in_slice), F.lit(0)).alias(f"_{v}_local") for v in value_cols]
    )
    totals = sliced.groupBy(*by, "_slice").agg(*[F.sum(v).alias(f"_{v}_slice") for v in value_cols])
    # At most n_slices rows per group: windows over it are tiny.
    over_slices = Window.partitionBy(*by).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *by,
        "_slice",
        *[F.coalesce(F.sum(f"_{v}_slice").over(over_slices), F.lit(0)).alias(f"_{v}_offset") for v in value_cols],
    )
    joined = local.join(F.broadcast(offsets), [*by, "_slice"])
    return joined.select(
        *[c for c in df.columns],
        *[(F.col(f"_{v}_local") + F.col(f"_{v}_offset")).alias(f"{v}_before") for v in value_cols],
    )


def with_positions(df: DataFrame, order: Sequence[Column], name: str = "position", n_slices: int | None = None) -> DataFrame:
    """``df`` with its rows numbered from 1 without gaps in ``order``, which no two rows may share.

    Rows are dealt to tasks by ranges of the order and numbered within each range; the few
    range sizes tell how many rows come before.  No task sees more than its range.
    """
    n_slices = n_slices if n_slices is not None else slice_count(df)
    dealt = df.repartitionByRange(n_slices, *order).withColumn("_slice", F.spark_partition_id())
    dealt = written(dealt, "numbered-rows")
    earlier = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = dealt.groupBy("_slice").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = offsets.select("_slice", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy("_slice").orderBy(*order))
    numbered = dealt.withColumn("_within", within).join(F.broadcast(offsets), "_slice")
    return numbered.select(*df.columns, (F.col("_within") + F.col("_before")).cast("bigint").alias(name))
