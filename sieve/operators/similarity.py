"""Near-duplicate detection over token sets with MinHash and banded LSH.

1. Documents with identical token sets are collapsed to one representative
   (the smallest id); copies of a set are near duplicates of each other by
   definition, so they never enter candidate generation.
2. Each distinct set gets a MinHash signature of ``bands * rows`` values.
   Token hashes are computed in the JVM; the signature is an Arrow-batched
   pandas UDF doing vectorised arithmetic per set.
3. Sets that agree on all ``rows`` values of some band become candidates.
   With 25 bands of 6 rows a pair at similarity 0.8 is found with probability
   about 0.9995, one at 0.3 with about 0.02.
4. Every candidate is verified with the exact Jaccard index, so no reported
   pair is wrong; representatives are then expanded back to their documents.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_BANDS = 25
DEFAULT_ROWS = 6


def _hash_params(n: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(seed)
    a = rng.integers(1, 1 << 30, size=n, dtype=np.uint64)
    b = rng.integers(0, 1 << 30, size=n, dtype=np.uint64)
    return a, b


def minhash_udf(n_hashes: int, seed: int, chunk_tokens: int = 65536):
    """Pandas UDF: array<bigint> token hashes -> array<bigint> MinHash signature.

    Signatures are computed for many sets at once: the token hashes of a chunk
    of rows are flattened, every hash function is applied to all of them in one
    array operation, and per-row minima are taken with ``minimum.reduceat``.
    Chunks hold about ``chunk_tokens`` tokens, bounding memory per task.
    """
    a, b = _hash_params(n_hashes, seed)
    prime = np.uint64((1 << 31) - 1)
    empty = np.full(n_hashes, np.iinfo(np.int64).max, dtype=np.int64)

    def chunk_signatures(rows: list[np.ndarray]) -> list[np.ndarray]:
        lengths = np.array([len(r) for r in rows])
        filled = [r for r in rows if len(r)]
        if not filled:
            return [empty] * len(rows)
        x = np.concatenate(filled).view(np.uint64) & np.uint64(0x7FFFFFFF)
        # (a * x + b) mod p for every hash function and token; a, x < 2^31.
        values = (a[:, None] * x[None, :] + b[:, None]) % prime
        starts = np.concatenate(([0], np.cumsum(lengths[lengths > 0])[:-1]))
        mins = np.minimum.reduceat(values, starts, axis=1).T.astype(np.int64)
        out, k = [], 0
        for n in lengths:
            if n:
                out.append(mins[k])
                k += 1
            else:
                out.append(empty)
        return out

    @F.pandas_udf(T.ArrayType(T.LongType()))
    def signature(hashes: pd.Series) -> pd.Series:
        rows = [np.asarray(h, dtype=np.int64) for h in hashes]
        out: list[np.ndarray] = []
        chunk: list[np.ndarray] = []
        size = 0
        for r in rows:
            chunk.append(r)
            size += len(r)
            if size >= chunk_tokens:
                out.extend(chunk_signatures(chunk))
                chunk, size = [], 0
        if chunk:
            out.extend(chunk_signatures(chunk))
        return pd.Series(out)

    return signature


def jaccard(a: F.Column, b: F.Column) -> F.Column:
    return (F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b))).cast("double")


# Members of a group that one task pairs with the rest of it.
GROUP_PART = 1000


def pairs_within(members: DataFrame, key: str) -> DataFrame:
    """All pairs (a, b), a < b, of the ``id`` values that share ``key``.

    A group is dealt into parts by its size and the other side repeated for each part, so
    the pairs of one hot key are formed by many tasks and small groups aren't repeated.
    """
    sizes = members.groupBy(key).agg(F.ceil(F.count("*") / GROUP_PART).cast("int").alias("parts"), F.count("*").alias("n"))
    sized = members.join(sizes.where("n > 1"), key)
    left = sized.select(key, F.col("id").alias("a"), F.pmod(F.xxhash64("id"), "parts").cast("int").alias("part"))
    right = sized.select(key, F.col("id").alias("b"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    return left.join(right, [key, "part"]).where("a < b").select("a", "b")


def near_duplicate_pairs(
    docs: DataFrame,
    id_col: str,
    terms_col: str,
    threshold: float = 0.8,
    bands: int = DEFAULT_BANDS,
    rows: int = DEFAULT_ROWS,
    seed: int = 17,
) -> DataFrame:
    """Pairs (id_a < id_b) whose distinct-term sets have Jaccard index >= threshold.

    ``terms_col`` must hold distinct terms.  Every reported similarity is exact.
    """
    members = docs.select(F.col(id_col).alias("id"), F.array_sort(F.col(terms_col)).alias("terms"))
    reps = members.groupBy("terms").agg(F.min("id").alias("rep"))
    member_of = members.join(reps, "terms").select("id", "rep").checkpoint(eager=True)
    reps = reps.checkpoint(eager=True)

    signature = minhash_udf(bands * rows, seed)
    signed = reps.select("rep", signature(F.transform("terms", lambda t: F.xxhash64(t))).alias("sig"))
    banded = signed.select(
        "rep",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(j).alias("band"), F.xxhash64(F.slice("sig", j * rows + 1, rows)).alias("key"))
                    for j in range(bands)
                ]
            )
        ).alias("b"),
    ).select("rep", "b.band", "b.key")
    candidates = pairs_within(banded.select(F.struct("band", "key").alias("bucket"), F.col("rep").alias("id")), "bucket").select(
        F.col("a").alias("rep_a"), F.col("b").alias("rep_b")
    ).distinct()
    terms_a = reps.select(F.col("rep").alias("rep_a"), F.col("terms").alias("terms_a"))
    terms_b = reps.select(F.col("rep").alias("rep_b"), F.col("terms").alias("terms_b"))
    verified = (
        candidates.join(terms_a, "rep_a")
        .join(terms_b, "rep_b")
        .select("rep_a", "rep_b", jaccard(F.col("terms_a"), F.col("terms_b")).alias("similarity"))
        .where(F.col("similarity") >= threshold)
    )
    # Expand representatives to documents: across sets, every member pair of
    # the two sets; within a set, every member pair at similarity 1.
    ma = member_of.select(F.col("rep").alias("rep_a"), F.col("id").alias("x"))
    mb = member_of.select(F.col("rep").alias("rep_b"), F.col("id").alias("y"))
    across = verified.join(ma, "rep_a").join(mb, "rep_b").select(
        F.least("x", "y").alias("id_a"), F.greatest("x", "y").alias("id_b"), "similarity"
    )
    within = pairs_within(member_of, "rep").select(F.col("a").alias("id_a"), F.col("b").alias("id_b"), F.lit(1.0).alias("similarity"))
    return across.unionByName(within)
