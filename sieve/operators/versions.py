"""Event deduplication, latest-version selection and an as-of lookup.

All "pick one row per key" steps are ``max``/``min`` over a struct whose first
fields are the ordering keys.  Those are ordinary aggregates with map-side
partial aggregation, so a key holding a third of all rows is reduced in every
map task before the shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sieve.llm.lookups import split_by_key


def first_delivery(df: DataFrame, key: str, arrival: str) -> DataFrame:
    """One row per ``key``: the delivery with the earliest ``arrival``.

    Redeliveries agree in every other column, so the kept row is the event with
    its first arrival time.
    """
    others = [c for c in df.columns if c not in (key, arrival)]
    picked = df.groupBy(key).agg(F.min(F.struct(arrival, *others)).alias("_r"))
    return picked.select(*[F.col(key) if c == key else F.col(f"_r.{c}").alias(c) for c in df.columns])


def latest_per_key(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    count_col: str | None = None,
) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` tuple.

    Nulls in an ordering column rank below every value (struct ordering puts
    null first).  ``count_col`` adds the number of rows of the key.
    """
    order = list(order)
    others = [c for c in df.columns if c != key and c not in order]
    aggs = [F.max(F.struct(*order, *others)).alias("_r")]
    if count_col:
        aggs.append(F.count(F.lit(1)).alias(count_col))
    picked = df.groupBy(key).agg(*aggs)
    cols = [F.col(key) if c == key else F.col(f"_r.{c}").alias(c) for c in df.columns]
    if count_col:
        cols.append(F.col(count_col))
    return picked.select(*cols)


def as_of(
    lookups: DataFrame,
    versions: DataFrame,
    key: str,
    lookup_time: str,
    version_time: str,
    version_id: str,
) -> DataFrame:
    """For each lookup row, the version of the same key in force at its time.

    The version in force is the one with the greatest ``version_time`` at or
    before ``lookup_time``, ties to the larger ``version_id``.  Appends
    ``<version_id>`` and ``<version_time>`` (null when none qualifies).

    Plan: lookups and versions are merged into one timeline; a window per
    (key, day) carries the last version forward to each lookup, and a second
    window over the (key, day) summaries supplies the version carried in from
    earlier days.  No pair of rows is ever formed, and the largest unit of work
    is one key's single day, not the key's whole history.
    """
    # Most keys may have no lookup; their versions are left out before the shuffles.
    versions, _ = split_by_key(versions, F.col(key), lookups.select(key))

    def day(c: str):
        return F.date_trunc("day", F.col(c))

    version = F.struct(F.col(version_time).alias("t"), F.col(version_id).alias("id"))
    row = F.struct(*[F.col(c) for c in lookups.columns])
    ver = versions.where(F.col(version_time).isNotNull()).select(
        F.col(key).alias("_k"),
        day(version_time).alias("_day"),
        F.col(version_time).alias("_t"),
        F.lit(0).alias("_kind"),
        version.alias("_v"),
        F.lit(None).cast(lookups.select(row.alias("r")).schema["r"].dataType).alias("_row"),
    )
    lk = lookups.select(
        F.col(key).alias("_k"),
        day(lookup_time).alias("_day"),
        F.col(lookup_time).alias("_t"),
        F.lit(1).alias("_kind"),
        F.lit(None).cast(ver.schema["_v"].dataType).alias("_v"),
        row.alias("_row"),
    )
    timeline = ver.unionByName(lk)
    in_day = Window.partitionBy("_k", "_day").orderBy("_t", "_kind", F.col("_v.id")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    matched = (
        timeline.withColumn("_same_day", F.last("_v", ignorenulls=True).over(in_day))
        .where(F.col("_kind") == 1)
        .select("_k", "_day", "_row", "_same_day")
    )
    # Per (key, day): the last version of that day; lookup-only days carry null.
    day_last = timeline.groupBy("_k", "_day").agg(F.max("_v").alias("_day_last"))
    earlier = Window.partitionBy("_k").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carry = day_last.withColumn("_carry", F.last("_day_last", ignorenulls=True).over(earlier)).select(
        "_k", "_day", "_carry"
    )
    resolved = matched.join(carry, ["_k", "_day"], "left")
    found = F.coalesce("_same_day", "_carry")
    return resolved.select(
        "_row.*",
        found["id"].alias(version_id),
        found["t"].alias(version_time),
    )
