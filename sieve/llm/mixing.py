"""Mixing document sources to target sizes by balanced sampling (the cube method).

Each source gets a target number of words.  Its documents are all taken the same
whole number of times, and the rest of the target is an inclusion probability
between 0 and 1.  The cube method (Deville and Tille, 2004) turns probabilities into
yes or no without changing the totals: it moves three undecided documents at a time
along the direction that leaves both the number of words and the number of documents
taken as they are, until one of them reaches 0 or 1.  What can't be decided that way
is a landing problem of at most ``LANDING`` documents, settled by the best of all
its outcomes.

Large sources are decided in blocks; what each block leaves open goes on to the next
level, so no source is gathered in one task.  Choices depend only on ids and sizes,
so reruns agree.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sieve.session import written

BLOCK = 8192
LANDING = 14


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; null counts as empty."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, cap: float) -> DataFrame:
    """(source, source_size, target) for ``sizes(source, size)``.

    Sources in code-point order (null last) take the weights in turn and divide
    ``share`` times all words among them.  No target exceeds ``cap`` times its source;
    the excess is shared again by weight.  The windows see one row per source.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.row_number().over(turn) - 1) % len(weights) + 1)
    everything = Window.partitionBy()
    # Sources fill up in the order of their room per weight; those before the first that doesn't are capped.
    filling = Window.orderBy("room", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    level = (F.col("all_words") - F.coalesce(F.sum("most").over(filling), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(filling), F.lit(0.0))
    )
    return (
        totals.withColumn("weight", weight)
        .withColumn("most", F.col("source_size") * F.lit(float(cap)))
        .withColumn("room", F.col("most") / F.col("weight"))
        .withColumn("all_words", F.sum("source_size").over(everything) * F.lit(float(share)))
        .withColumn("level", level)
        .withColumn("per_weight", F.min(F.when(F.col("level") <= F.col("room"), F.struct("room", "level"))).over(everything)["level"])
        .select("source", "source_size", F.least("most", F.coalesce(F.col("per_weight") * F.col("weight"), "most")).alias("target"))
    )


def fly(chance: np.ndarray, size: np.ndarray, leave: int, rng: np.random.Generator) -> np.ndarray:
    """Decide all but ``leave`` units, keeping the sums of ``chance`` and ``chance * size``."""
    p, s = chance.tolist(), size.tolist()
    undecided = sum(0 < x < 1 for x in p)
    waiting = iter([i for i, x in enumerate(p) if 0 < x < 1])
    moving: list[int] = []
    draws = iter(rng.random(len(p) + 1).tolist())
    while undecided > max(leave, 2):
        while len(moving) < 3:
            moving.append(next(waiting))
        a, b, c = moving
        way = (s[b] - s[c], s[c] - s[a], s[a] - s[b])
        if way == (0, 0, 0):
            way = (1.0, -1.0, 0.0)
        up = min((1 - p[i]) / w if w > 0 else -p[i] / w for i, w in zip(moving, way) if w)
        down = min(p[i] / w if w > 0 else (p[i] - 1) / w for i, w in zip(moving, way) if w)
        step = up if next(draws) * (up + down) < down else -down
        for i, w in zip(moving, way):
            x = p[i] + step * w
            p[i] = 0.0 if x < 1e-9 else 1.0 if x > 1 - 1e-9 else x
        moving = [i for i in moving if 0 < p[i] < 1]
        undecided -= 3 - len(moving)
    return np.array(p)


def land(chance: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Decide the few open units so that the words taken, then the documents, change least."""
    open_ = np.flatnonzero((chance > 0) & (chance < 1))
    outcomes = (np.arange(2 ** len(open_))[:, None] >> np.arange(len(open_))) & 1
    words = np.abs(outcomes @ size[open_] - chance[open_] @ size[open_])
    units = np.abs(outcomes.sum(axis=1) - chance[open_].sum())
    out = chance.copy()
    out[open_] = outcomes[np.lexsort((units, np.round(words)))[0]]
    return out


def balanced_sample(units: DataFrame) -> DataFrame:
    """``units(stratum, id, size, chance)`` with ``chance`` decided: 1 for the units taken, else 0.

    In each stratum the taken words and units come to the sums that the chances promise.
    """
    columns = ["stratum", "id", "size", "chance"]
    pending, decided = units.select(*columns), []
    while True:
        blocks = pending.groupBy("stratum").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
        last = (blocks.agg(F.max("blocks")).first()[0] or 1) == 1

        def settle(rows: pd.DataFrame) -> pd.DataFrame:
            rows = rows.sort_values(["turn", "id", "size"], kind="stable")
            rng = np.random.default_rng(abs(int(rows["turn"].iloc[0])))
            size = rows["size"].to_numpy(float)
            chance = fly(rows["chance"].to_numpy(float), size, LANDING, rng)
            return rows.assign(chance=land(chance, size) if last else chance)[columns]

        dealt = (
            pending.join(blocks, pending["stratum"].eqNullSafe(blocks["stratum"]))
            .select(pending["*"], "blocks")
            .withColumn("turn", F.xxhash64("id", "size"))
            .withColumn("block", F.pmod("turn", "blocks"))
        )
        schema = "stratum string, id bigint, size bigint, chance double"
        settled = written(dealt.groupBy("stratum", "block").applyInPandas(settle, schema), "mixing")
        decided.append(settled.where("chance in (0, 1)"))
        if last:
            break
        pending = settled.where("chance > 0 and chance < 1")
    everything = decided[0]
    for more in decided[1:]:
        everything = everything.unionByName(more)
    return everything


def mixed_sources(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    cap: float = 2.0,
) -> DataFrame:
    """(id, source, size, source_size, target, copies, taken): how often the mix takes each document.

    A null text has no words; null is a source of its own; a source without words has
    target 0.  Rows that repeat an id are decided one by one.
    """
    sizes = written(
        documents.select(
            F.col(id_column).cast("bigint").alias("id"),
            F.col(source_column).cast("string").alias("source"),
            word_count(F.col(text_column)).alias("size"),
        ),
        "sizes",
    )
    targets = written(source_targets(sizes, weights, share, cap), "targets").withColumn(
        "ratio", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    )
    units = sizes.join(targets, sizes["source"].eqNullSafe(targets["source"])).select(
        sizes["source"].alias("stratum"), "id", "size", (F.col("ratio") - F.floor("ratio")).alias("chance")
    )
    taken = balanced_sample(units)
    return (
        taken.join(targets, taken["stratum"].eqNullSafe(targets["source"]))
        .withColumn("copies", (F.floor("ratio") + F.col("chance")).cast("bigint"))
        .select(
            F.col("id").alias(id_column),
            F.col("stratum").alias(source_column),
            "size",
            "source_size",
            "target",
            "copies",
            (F.col("size") * F.col("copies")).alias("taken"),
        )
    )


def mixed_documents(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source") -> DataFrame:
    """The documents as often as the mix takes them, all columns unchanged; rows that share an id are taken alike."""
    taken = mixed_sources(documents, id_column, text_column, source_column)
    copies = taken.groupBy(F.col(id_column).alias("_id")).agg(F.max("copies").alias("_copies")).where("_copies > 0")
    return (
        documents.join(copies, documents[id_column].eqNullSafe(F.col("_id")))
        .withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("bigint"), "_copies")))
        .select(*(documents[c] for c in documents.columns))
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a weighted mix of all document sources takes of each document."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return mixed_sources(documents).select("doc_id", "source", "size", "source_size", "target", "copies", "taken")
