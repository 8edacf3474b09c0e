"""Near-duplicate embeddings by lattice hashing.

Vectors that are close stay close under a random projection.  Each table projects the
unit vectors to CODES x 8 dimensions and decodes every 8 of them to the nearest point
of the E8 lattice, the densest packing in eight dimensions; the lattice points are the
vector's cell.  A vector is also filed under neighbouring cells it nearly fell into.
Vectors that meet in a cell, one of them in its home cell, are compared exactly.

Equal vectors collapse first and count by their number.  Large cells are compared in
bounded blocks.  Vectors that are null, empty or zero or hold null or non-finite
components link with nothing, as do those without a label.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sieve.llm.blocks import block_tables, dealt_into_blocks
from sieve.llm.components import connected_components
from sieve.session import written

TABLES = 10
CODES = 2
PROBES = 2
# Cell width in units of a unit vector's usual length along one projected direction.
WIDTH = 3.0


def nearest_e8(points: np.ndarray) -> np.ndarray:
    """Twice the nearest E8 lattice point of each row of eight numbers, as integers.

    E8 is D8 (integers with an even sum) together with D8 shifted by one half.
    """

    def nearest_d8(x: np.ndarray) -> np.ndarray:
        near = np.rint(x)
        error = x - near
        odd = np.flatnonzero(near.sum(axis=1) % 2)
        worst = np.abs(error[odd]).argmax(axis=1)
        near[odd, worst] += np.where(error[odd, worst] >= 0, 1, -1)
        return near

    whole, half = nearest_d8(points), nearest_d8(points - 0.5) + 0.5
    closer = ((points - whole) ** 2).sum(axis=1) <= ((points - half) ** 2).sum(axis=1)
    return np.where(closer[:, None], 2 * whole, 2 * half).astype(np.int16)


def cells(unit: np.ndarray) -> Iterator[tuple[int, bool, np.ndarray]]:
    """(table, home, cell of each vector) for the home and neighbouring cells of unit vectors."""
    n, width = unit.shape
    for table in range(TABLES):
        rng = np.random.default_rng(1000 + table)
        axes = rng.standard_normal((width, 8 * CODES))
        turned = (unit @ axes).reshape(n * CODES, 8) / WIDTH * 2
        home = nearest_e8(turned)
        yield table, True, _cell_keys(home.reshape(n, -1), table)
        # The direction from the lattice point to the vector leads to the cell nearly hit.
        offset = (turned - home / 2).reshape(n, CODES, 8)
        far = np.linalg.norm(offset, axis=2)
        for probe in range(PROBES):
            code = np.argsort(-far, axis=1, kind="stable")[:, probe % CODES]
            push = np.zeros((n, CODES, 8))
            push[np.arange(n), code] = offset[np.arange(n), code] * (0.6 + 0.4 * (probe // CODES))
            near = nearest_e8(turned + push.reshape(n * CODES, 8))
            yield table, False, _cell_keys(near.reshape(n, -1), table)


def _cell_keys(codes: np.ndarray, table: int) -> np.ndarray:
    rows = np.ascontiguousarray(codes)
    return np.fromiter((xxhash.xxh3_64_intdigest(r.tobytes(), seed=table) for r in rows), np.uint64, len(rows)).view(np.int64)


def vectors_of(column: pa.Array) -> list[np.ndarray | None]:
    """Each vector in double precision, None where it can't be compared."""
    out: list[np.ndarray | None] = []
    for value in column:
        x = None
        if value.is_valid and len(value.values) and not value.values.null_count:
            x = value.values.to_numpy(zero_copy_only=False).astype(np.float64)
            norm = np.linalg.norm(x / np.abs(x).max()) if np.isfinite(x).all() and x.any() else 0
            x = x / np.abs(x).max() / norm if norm else None
        out.append(x)
    return out


def similar_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.98,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> DataFrame:
    """(id, n_links, component_id, kept): rows of equal label linked where the cosine reaches ``threshold``."""

    def unit_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit = [None if x is None else x.tobytes() for x in vectors_of(batch.column("vector"))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("label"), pa.array(unit, pa.binary())], ["id", "label", "unit"]
            )

    def file_away(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = batch.column("unit").to_pylist()
            for size in sorted({len(x) for x in raw}):
                at = np.array([i for i, x in enumerate(raw) if len(x) == size])
                unit = np.frombuffer(b"".join(raw[i] for i in at), np.float64).reshape(len(at), -1)
                ids, salt = batch.column("id").take(pa.array(at)), batch.column("label_hash").take(pa.array(at)).to_numpy()
                for _, home, keys in cells(unit):
                    yield pa.RecordBatch.from_arrays(
                        [ids, pa.array(keys ^ salt ^ size), pa.array([home] * len(at))], ["id", "group_key", "home"]
                    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in block_tables(batches):
            ids, home, part = (block.column(c).to_numpy() for c in ("id", "home", "part"))
            unit = np.frombuffer(b"".join(block.column("unit").to_pylist()), np.float64).reshape(len(ids), -1)
            near = np.triu(unit @ unit.T >= threshold, 1) & (home[:, None] | home)
            if block.column("left_part")[0] != block.column("right_part")[0]:
                near &= part[:, None] != part
            a, b = np.nonzero(near)
            a, b = ids[a], ids[b]
            if len(a):
                yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])

    rows = embeddings.select(
        F.col(id_column).cast("bigint").alias("id"), F.col(label_column).cast("string").alias("label"), F.col(vector_column).alias("vector")
    )
    units = written(rows.mapInArrow(unit_vectors, "id bigint, label string, unit binary"), "unit-vectors")
    comparable = units.where("unit is not null and label is not null and id is not null")
    classes = written(comparable.groupBy("label", "unit").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "vector-classes")
    filed = written(
        classes.select("id", F.xxhash64("label").alias("label_hash"), "unit")
        .mapInArrow(file_away, "id bigint, group_key bigint, home boolean")
        .groupBy("id", "group_key")
        .agg(F.max("home").alias("home")),
        "cells",
    )
    # A cell that is nobody's home brings no one together.
    sizes = filed.groupBy("group_key").agg(F.count("*").alias("members"), F.max("home").alias("any")).where("members > 1 and any").drop("any")
    keys = ["group_key", "left_part", "right_part"]
    blocks = dealt_into_blocks(filed, sizes, "id").join(classes.select("id", "unit"), "id")
    links = written(
        blocks.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(compare, "a bigint, b bigint").distinct().where("a != b"),
        "vector-links",
    )
    merged = connected_components(links)
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    partners = (
        both.join(classes.select(F.col("id").alias("b"), "copies"), "b").groupBy(F.col("a").alias("node")).agg(F.sum("copies").alias("others"))
    )
    of_class = (
        classes.withColumnRenamed("id", "node")
        .join(partners, "node", "left")
        .join(merged, "node", "left")
        .select(
            "label",
            "unit",
            (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
            F.coalesce("component", "node").alias("component_id"),
        )
    )
    return (
        units.join(of_class, ["label", "unit"], "left")
        .select(
            F.col("id").alias(id_column),
            F.when(F.col("id").isNull(), 0).otherwise(F.coalesce("n_links", F.lit(0))).cast("bigint").alias("n_links"),
            F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"),
        )
        .withColumn("kept", F.col(id_column).eqNullSafe(F.col("component_id")))
    )


def near_embedding_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of nearly parallel embeddings with the same label, and which one of each stays."""
    return similar_embeddings(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
