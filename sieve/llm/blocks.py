"""Comparing the members of groups of any size in bounded, parallel blocks.

A group with n members is dealt into parts of about PART members each, and every
pair of parts becomes one block.  Each pair of members thus meets in exactly one
block, no block holds more than about two parts, and a group that holds a third of
all rows is spread over as many tasks as it needs.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PART = 1024
BLOCK_COLUMNS = ("group_key", "left_part", "right_part", "part")


def dealt_into_blocks(members: DataFrame, sizes: DataFrame, member_column: str, part: int = PART) -> DataFrame:
    """``members(group_key, ...)`` repeated for every block they take part in.

    ``sizes(group_key, members)`` has one row per group; groups missing there are left out.
    """
    parts = F.ceil(F.col("members") / part).cast("int")
    dealt = (
        members.join(sizes, "group_key")
        .withColumn("parts", parts)
        .withColumn("part", F.pmod(F.xxhash64(member_column), F.col("parts")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    )
    return (
        dealt.withColumn("left_part", F.least("part", "other"))
        .withColumn("right_part", F.greatest("part", "other"))
        .drop("members", "parts", "other")
    )


def block_tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The blocks of a partition sorted by BLOCK_COLUMNS, one Arrow table each, whatever the batch size."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = [batch.column(c) for c in BLOCK_COLUMNS[:3]]
        if batch.num_rows > 1:
            changed = pc.not_equal(keys[0][1:], keys[0][:-1])
            for key in keys[1:]:
                changed = pc.or_(changed, pc.not_equal(key[1:], key[:-1]))
            starts = [0, *(i + 1 for i in pc.indices_nonzero(changed).to_pylist())]
        else:
            starts = [0]
        if held and any(held[-1].column(c)[0] != k[0] for c, k in zip(BLOCK_COLUMNS[:3], keys)):
            yield pa.Table.from_batches(held)
            held = []
        for start, stop in zip(starts, [*starts[1:], batch.num_rows]):
            held.append(batch.slice(start, stop - start))
            if stop < batch.num_rows:
                yield pa.Table.from_batches(held)
                held = []
    if held:
        yield pa.Table.from_batches(held)
