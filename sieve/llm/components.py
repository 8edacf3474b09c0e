"""Connected components of a link table, computed by Spark joins alone.

Alternating star contraction (Kiveris et al., "Connected Components in MapReduce
and Beyond", 2014): every node's larger neighbours are attached to the smallest
node it knows, then every node's smaller neighbours are.  Each step keeps the
components and shrinks the links towards one star around each component's smallest
id; no component, however large, is gathered in one task, and no table of links is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sieve.session import written


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links(a, b)``; component is the smallest node reachable.

    Links may repeat, point either way or join a node to itself; a null end is no link.
    """
    edges = _tidy(links.select(F.greatest("a", "b").alias("big"), F.least("a", "b").alias("small")).where(
        F.col("a").isNotNull() & F.col("b").isNotNull()
    ))
    before = None
    while (state := _state(edges)) != before:
        before = state
        edges = _tidy(_small_star(_large_star(edges)))
    return edges.select(F.col("big").alias("node"), F.col("small").alias("component")).unionByName(
        edges.select(F.col("small").alias("node"), F.col("small").alias("component")).distinct()
    )


def _tidy(edges: DataFrame) -> DataFrame:
    return written(edges.where("big > small").distinct(), "components")


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("big", "small"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("big").alias("node"), F.col("small").alias("other")).unionByName(
        edges.select(F.col("small").alias("node"), F.col("big").alias("other"))
    )
    least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("root"))
    return both.where("other > node").join(least.hint("merge"), "node").select(F.col("other").alias("big"), F.col("root").alias("small"))


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("big").agg(F.min("small").alias("root"))
    moved = edges.join(least.hint("merge"), "big").select(F.col("small").alias("big"), F.col("root").alias("small"))
    return moved.unionByName(least.select("big", F.col("root").alias("small")))
