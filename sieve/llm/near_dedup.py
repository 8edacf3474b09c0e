"""Near-duplicate documents by bottom-k sketches of word shingles.

One hash function maps every shingle (a run of consecutive words) to 64 bits; a
document's sketch is its smallest hash values.

1. Documents with equal shingle sets collapse to the one with the smallest id.
2. Inverted lists say which documents retain the same value among their smallest
   ``INDEXED`` ones.  Near copies share most of those values, so documents that share
   fewer with any others are left out, and each need only be listed under its rarest
   ones (prefix filtering): passages that many documents quote do not bring them together.
   Documents stay in a long list only if enough of a larger sample of their values occurs
   in other documents of such lists: a long passage in common is not yet a near copy.
3. Every list is cut into parts of bounded size, and the members of each part are
   compared: the overlap of two sketches inside the sketch of their union estimates
   the Jaccard similarity (it is exact for sets that fit into a sketch).
4. Links that hold a part together are confirmed on the full shingle sets.  The lists
   of one document are cut differently, so the parts of a large group grow together.
5. Members of long lists that are still outside the list's main group are compared
   with all the others.  A group of n near copies thus costs work in proportion to n.

So many values are listed that two documents at the threshold miss each other with a
chance below one in a million, also where one text extends the other (see values_listed).
Texts without words link with nothing.

Tables with a row per document or link are joined by shuffles (the merge hint): as Parquet
they can look small enough to broadcast, and take many times that in the driver's memory.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sieve.llm.blocks import block_tables
from sieve.llm.components import connected_components
from sieve.llm.lookups import split_by_key
from sieve.llm.words import mix, slices, split_words
from sieve.llm.workers import tidy
from sieve.session import written

INDEXED = 32
MISSED = 1e-6
SKETCH = 1024
# Values of each document that are looked at before it is compared with a long list's other members.
SAMPLE = 256
# Text bytes whose shingles a worker holds at once.
SLICE = 2 << 20
# Members of an inverted list that are compared with each other in one block.
LIST_PART = 512
# Values whose holders are counted in one matrix product.
COLUMNS = 1024


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a shorter text is one shingle."""
    words = split_words(texts)
    hashes = mix(words.hashes())[words.codes] if len(words.codes) else np.empty(0, np.uint64)
    # Position by position: hash of the words i .. i + width - 1.
    run = hashes.copy()
    for k in range(1, width):
        run[:-k] = mix(run[:-k] + np.uint64(k)) + hashes[k:]
    run = mix(run)
    for start, stop in zip(words.offsets[:-1], words.offsets[1:]):
        if stop - start >= width:
            yield np.unique(run[start : stop - width + 1])
        elif stop > start:
            whole = xxhash.xxh3_64_intdigest(hashes[start:stop].tobytes(), seed=int(stop - start))
            yield np.array([whole], np.uint64)
        else:
            yield np.empty(0, np.uint64)


def fingerprints(documents: DataFrame, width: int) -> DataFrame:
    """(id, n_shingles, set_key, retained) of ``documents(id, text)``."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE):
            sets = list(shingle_sets(batch.column("text"), width))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                    pa.array([s[:INDEXED].view(np.int64) for s in sets], pa.list_(pa.int64())),
                ],
                ["id", "n_shingles", "set_key", "retained"],
            )

    return documents.mapInArrow(tidy(build), "id bigint, n_shingles bigint, set_key binary, retained array<bigint>")


def full_sets(documents: DataFrame, width: int) -> DataFrame:
    """(id, n_shingles, sketch, shingles) of ``documents(id, text)``; shingles is the whole set."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE):
            sets = list(shingle_sets(batch.column("text"), width))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([(s[:SKETCH] >> np.uint64(32)).astype(np.uint32).tobytes() for s in sets], pa.binary()),
                    pa.array([s.tobytes() for s in sets], pa.binary()),
                ],
                ["id", "n_shingles", "sketch", "shingles"],
            )

    return documents.mapInArrow(tidy(build), "id bigint, n_shingles bigint, sketch binary, shingles binary")


def values_listed(threshold: float, retained: int = INDEXED) -> int:
    """Under how many of its ``retained`` values a document is listed.

    Of a text's values, those that a longer text at the threshold doesn't share are at worst
    its rarest.  As many are listed as are all unshared with a chance below ``MISSED``.
    """
    apart = [math.comb(retained, k) * (1 - threshold) ** k * threshold ** (retained - k) for k in range(retained + 1)]
    return next(n for n in range(1, retained + 1) if sum(apart[n:]) < MISSED)


def inverted_lists(representatives: DataFrame, threshold: float) -> DataFrame:
    """(group_key, id, members): which documents retain the same rare value, and how many do."""
    rarest = values_listed(threshold)
    # Near copies share all values but those; of small sets, which are retained whole, the threshold's share.
    needed = F.least(F.floor(F.size("values") * threshold), F.lit(INDEXED - rarest + 1))
    listed = representatives.select("id", F.explode("retained").alias("group_key"))
    sizes = listed.groupBy("group_key").agg(F.count("*").alias("members"))
    # Rarest first: values of one document only come before all others, and lead nowhere.
    ranked = (
        listed.join(sizes.hint("merge"), "group_key")
        .groupBy("id")
        .agg(F.sort_array(F.collect_list(F.struct("members", "group_key"))).alias("values"))
        .where(F.size(F.filter("values", lambda v: v["members"] > 1)) >= needed)
        .select("id", F.explode(F.slice("values", 1, rarest)).alias("entry"))
        .where("entry.members > 1")
        .select("id", F.col("entry.group_key").alias("group_key"))
    )
    ranked = written(ranked, "ranked-values")
    # Lists that hold the same documents are searched once.
    kept = (
        ranked.groupBy("group_key")
        .agg(
            F.count("*").alias("members"),
            F.bit_xor(F.xxhash64("id")).alias("x"),
            F.sum(F.shiftright(F.xxhash64("id"), 24)).alias("s"),
        )
        .where("members > 1")
        .groupBy("members", "x", "s")
        .agg(F.min("group_key").alias("group_key"))
    )
    return ranked.join(kept.select("group_key", "members").hint("merge"), "group_key")


def without_lone_members(lists: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """The lists; long ones only with members that share enough values with any others to have a near copy there.

    Sets of up to ``SAMPLE`` values are looked at whole.  Near copies that meet in a long list are
    both in one, so values are only counted among the documents in long lists.
    """

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [np.frombuffer(v.as_buffer(), np.int32)[:SAMPLE] for v in batch.column("sketch")]
            ids = np.repeat(batch.column("id").to_numpy(), [len(v) for v in values])
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(np.concatenate([ids[:0].astype(np.int32), *values]))], ["id", "value"])

    long = lists.where(F.col("members") > LIST_PART)
    listed = sets.join(long.select("id").distinct().hint("merge"), "id", "left_semi").select("id", "sketch")
    values = written(listed.mapInArrow(tidy(sample), "id bigint, value int"), "sampled-values")
    repeated = values.groupBy("value").agg(F.count("*").alias("n")).where("n > 1")
    shared = values.join(repeated.hint("merge"), "value", "left_semi").groupBy("id").agg(F.count("*").alias("shared"))
    sizes = values.groupBy("id").agg(F.count("*").alias("n"))
    needed = F.when(F.col("n") < SAMPLE, F.floor(F.col("n") * threshold)).otherwise(SAMPLE - values_listed(threshold, SAMPLE) + 1)
    likely = shared.join(sizes.hint("merge"), "id").where(F.col("shared") >= needed).select("id")
    kept = written(long.drop("members").join(likely.hint("merge"), "id", "left_semi"), "likely-members")
    members = kept.groupBy("group_key").agg(F.count("*").alias("members")).where("members > 1")
    return lists.where(F.col("members") <= LIST_PART).unionByName(kept.join(members.hint("merge"), "group_key"))


def _parts(members: str) -> F.Column:
    return F.ceil(F.col(members) / LIST_PART).cast("int")


def _part_of(parts: F.Column) -> F.Column:
    """A member's part, drawn anew for every list."""
    return F.pmod(F.xxhash64("id", "group_key"), parts).cast("int")


def blocks_within_parts(lists: DataFrame) -> DataFrame:
    """Blocks that compare the members of each part of a list with each other."""
    part = _part_of(_parts("members"))
    return lists.select(
        "group_key", part.alias("left_part"), part.alias("right_part"), "id", F.lit(True).alias("asks"), F.col("id").alias("component")
    )


def _united(rows: DataFrame) -> DataFrame:
    """``rows(group_key, id, members, component, main, strangers)`` with lists of one main group made one where that saves comparisons.

    A large group has a long list for each of its common values, most with the same strangers.
    """
    rows = written(rows.select("group_key", "id", "members", "component", "main", "strangers"), "strangers")
    cost = F.col("strangers").cast("double") * F.col("members")
    apart = rows.groupBy("main", "group_key").agg(F.first(cost).alias("cost")).groupBy("main").agg(F.sum("cost").alias("apart"))
    together = rows.select("main", "id", "component").distinct()
    sizes = together.groupBy("main").agg(F.count("*").alias("members"), F.count_if(F.col("component") != F.col("main")).alias("strangers"))
    cheaper = written(sizes.join(apart.hint("merge"), "main").where(cost < F.col("apart")).drop("apart"), "united-lists")
    united = together.join(cheaper.hint("merge"), "main").withColumn("group_key", F.xxhash64("main"))
    return rows.join(cheaper.select("main").hint("merge"), "main", "left_anti").unionByName(united)


def blocks_of_strangers(lists: DataFrame, merged: DataFrame) -> DataFrame:
    """Blocks that compare members outside a long list's main group with all its members.

    Two members of different groups can't both be in the main one, so none are missed.
    """
    long = lists.where(F.col("members") > LIST_PART).join(merged.withColumnRenamed("node", "id").hint("merge"), "id", "left")
    long = written(long.withColumn("component", F.coalesce("component", "id")), "long-lists")
    shares = long.groupBy("group_key", "component").agg(F.count("*").alias("n"))
    main = (
        shares.groupBy("group_key")
        .agg(F.max(F.struct("n", "component")).alias("main"), F.sum("n").alias("total"))
        .select("group_key", F.col("main.component").alias("main"), (F.col("total") - F.col("main.n")).alias("strangers"))
        .where("strangers > 0")
    )
    rows = _united(long.join(main.hint("merge"), "group_key"))
    left, right = _parts("strangers"), _parts("members")
    every = lambda parts: F.explode(F.sequence(F.lit(0), parts - 1))
    asking = rows.where("component <> main").select(
        "group_key", _part_of(left).alias("left_part"), every(right).alias("right_part"), "id", F.lit(True).alias("asks"), "component"
    )
    asked = rows.select(
        "group_key", every(left).alias("left_part"), _part_of(right).alias("right_part"), "id", F.lit(False).alias("asks"), "component"
    )
    return asking.unionByName(asked)


def candidate_links(blocks: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Pairs (a, b) whose estimated similarity leaves a link possible, enough to connect the groups of each block."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in block_tables(batches):
            a, b = block_links(table, threshold)
            if len(a):
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    keys = ["group_key", "left_part", "right_part"]
    # Comparing costs far more than its few bytes suggest: keep all partitions.
    n = int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = blocks.join(sets.select("id", "n_shingles", "sketch").hint("merge"), "id").repartition(n, *keys)
    return dealt.sortWithinPartitions(*keys).mapInArrow(tidy(link), "a bigint, b bigint").distinct()


def shared_common_values(owner: np.ndarray, codes: np.ndarray, common: np.ndarray, asks: np.ndarray) -> np.ndarray:
    """How many of the ``common`` values each asking member (row) shares with every member (column).

    Member ``owner[j]`` holds value ``codes[j]``.
    """
    shared = np.zeros((asks.sum(), len(asks)), np.float32)
    column = np.cumsum(common, dtype=np.int32) - 1
    held = common[codes]
    owner, column = owner[held], column[codes[held]]
    for first in range(0, common.sum(), COLUMNS):
        here = (column >= first) & (column < first + COLUMNS)
        cells = np.bincount(owner[here] * COLUMNS + column[here] - first, minlength=len(asks) * COLUMNS)
        holds = cells.reshape(-1, COLUMNS).astype(np.float32)
        shared += np.minimum(holds[asks], 1) @ holds.T
    return shared


def sampled_similarity(a: np.ndarray, b: np.ndarray) -> tuple[float, int]:
    """The share of common values among the smallest ``SKETCH`` of the union, a random sample of it, and the sample's size."""
    merged = np.sort(np.concatenate((a, b)))
    twice = np.append(merged[1:] == merged[:-1], False)
    sample = np.flatnonzero(np.append(True, ~twice[:-1]))[:SKETCH]
    return np.count_nonzero(twice[sample]) / len(sample), len(sample)


def block_links(table: pa.Table, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Links of one block: sure ones that span its groups, and every doubtful one between groups.

    Rows that ask are compared with each other and with all that don't, unless they
    are in one component already.
    """
    sizes = table.column("n_shingles").to_numpy()
    order = np.argsort(sizes, kind="stable")
    sizes = sizes[order]
    ids = table.column("id").to_numpy()[order]
    asks = table.column("asks").to_numpy()[order]
    _, group = np.unique(table.column("component").to_numpy()[order], return_inverse=True)
    raw = table.column("sketch").to_pylist()
    values = [np.frombuffer(raw[i], np.uint32) for i in order]
    counts = np.array([len(v) for v in values])
    owner = np.repeat(np.arange(len(ids), dtype=np.int32), counts)
    _, codes = np.unique(np.concatenate(values), return_inverse=True)
    holders = np.bincount(codes)
    # Matrix products count what many members share; values of one member count for nothing.
    common = holders >= max(8, len(ids) / 16)
    shared_common = shared_common_values(owner, codes, common, asks)
    rare = (~common & (holders > 1))[codes]
    owner, codes = owner[rare], codes[rare]
    starts = np.searchsorted(owner, np.arange(len(ids) + 1))
    mine = np.zeros(len(holders), bool)
    # No estimate from a sample reaches the threshold, less its margin, with fewer shared values.
    least = SKETCH * max(threshold / 3, threshold - 6 * np.sqrt(threshold * (1 - threshold) / SKETCH))
    distinct = [np.unique(v) for v in values] if sizes[-1] > SKETCH else values
    sure: list[tuple[np.ndarray, np.ndarray]] = []
    doubtful: list[tuple[np.ndarray, np.ndarray]] = []
    for row, i in enumerate(np.flatnonzero(asks)):
        # Sizes ascend: only a range of them can be similar enough.
        first = i + 1 if asks.all() else int(np.searchsorted(sizes, sizes[i] * threshold - 1e-9))
        last = int(np.searchsorted(sizes, sizes[i] / threshold + 1e-9, side="right"))
        if last <= first:
            continue
        others = np.arange(first, last)
        own = codes[starts[i] : starts[i + 1]]
        mine[own] = True
        span = slice(starts[first], starts[last])
        shared = shared_common[row, first:last] + np.bincount(owner[span][mine[codes[span]]] - first, minlength=last - first)
        mine[own] = False
        apart = group[others] != group[i]
        similar = shared / np.maximum(sizes[i] + sizes[others] - shared, 1)
        margin = np.zeros(len(others))
        partial = np.maximum(sizes[others], sizes[i]) > SKETCH
        for k in np.flatnonzero(apart & partial & (shared >= least)):
            similar[k], n = sampled_similarity(distinct[i], distinct[others[k]])
            margin[k] = 5 * np.sqrt(threshold * (1 - threshold) / n)
        certain = apart & (similar >= threshold + margin - 1e-9)
        maybe = apart & ~certain & (similar >= threshold - margin - 1e-9)
        if certain.any():
            sure.append((np.full(certain.sum(), i), others[certain]))
        if maybe.any():
            doubtful.append((np.full(maybe.sum(), i), others[maybe]))
    chosen_a, chosen_b, root = spanning(sure, group)
    for a, b in doubtful:
        apart = root[a] != root[b]
        chosen_a.append(a[apart])
        chosen_b.append(b[apart])
    if not chosen_a:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    a, b = ids[np.concatenate(chosen_a)], ids[np.concatenate(chosen_b)]
    return np.minimum(a, b), np.maximum(a, b)


def spanning(links: list[tuple[np.ndarray, np.ndarray]], group: np.ndarray) -> tuple[list, list, np.ndarray]:
    """Links that connect what all ``links`` connect, those of well-linked members first; each member's new group."""
    root, n = group.copy(), len(group)
    if not links:
        return [], [], root
    a, b = (np.concatenate(x) for x in zip(*links))
    a, b = np.concatenate((a, b)), np.concatenate((b, a))
    order = np.argsort(a, kind="stable")
    a, b = a[order], b[order]
    starts = np.searchsorted(a, np.arange(n + 1))
    chosen_a, chosen_b = [], []
    for hub in np.argsort(-np.diff(starts), kind="stable"):
        near = b[starts[hub] : starts[hub + 1]]
        roots, first = np.unique(root[near], return_index=True)
        new = roots != root[hub]
        if new.any():
            joined = near[first[new]]
            chosen_a.append(np.full(len(joined), hub))
            chosen_b.append(joined)
            root[np.isin(root, roots[new])] = root[hub]
    return chosen_a, chosen_b, root


def confirmed_links(pairs: DataFrame, sets: DataFrame, threshold_percent: int) -> DataFrame:
    """The pairs whose full shingle sets reach the threshold exactly."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("x"), batch.column("y")):
                left, right = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                shared = len(np.intersect1d(left, right, assume_unique=True))
                keep.append(100 * shared >= threshold_percent * (len(left) + len(right) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    # Sets are large, so those without a pair are left out before the shuffles.
    left, right = (split_by_key(sets, F.col("id"), pairs.select(end))[0] for end in ("a", "b"))
    joined = pairs.join(left.select(F.col("id").alias("a"), F.col("shingles").alias("x")).hint("merge"), "a").join(
        right.select(F.col("id").alias("b"), F.col("shingles").alias("y")).hint("merge"), "b"
    )
    return joined.select("a", "b", "x", "y").mapInArrow(tidy(compare), "a bigint, b bigint")


def rows_with_ids(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows whose id is among the ``wanted`` ones; most others are dropped before any text is shuffled."""
    near, _ = split_by_key(rows, F.col("id"), wanted.select("id"))
    return near.join(wanted.select("id").distinct().hint("merge"), "id", "left_semi")


def near_duplicate_groups(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    width: int = 5,
    threshold_percent: int = 80,
) -> DataFrame:
    """(id, n_shingles, component_id, kept) per document.

    Documents whose sets of ``width``-word shingles have a Jaccard similarity of at
    least ``threshold_percent`` are linked; component_id is the smallest id reachable.
    Null and wordless texts have no shingles and stay alone, as do rows without id.
    """
    rows = documents.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text"))
    signed = written(fingerprints(rows, width), "fingerprints")
    worded = signed.where("n_shingles > 0 and id is not null")
    classes = written(
        worded.groupBy("set_key").agg(F.min(F.struct("id", "retained")).alias("first")), "classes"
    )
    lists = written(inverted_lists(classes.select("first.*"), threshold_percent / 100), "inverted-lists")
    sets = written(full_sets(rows_with_ids(rows, lists), width), "shingle-sets")

    def any_long() -> bool:
        return not lists.where(F.col("members") > LIST_PART).isEmpty()

    if any_long():
        lists = written(without_lone_members(lists, sets, threshold_percent / 100), "likely-lists")

    def links_in(blocks: DataFrame) -> DataFrame:
        pairs = written(candidate_links(blocks, sets, threshold_percent / 100), "candidates")
        return written(confirmed_links(pairs, sets, threshold_percent), "links")

    links = links_in(blocks_within_parts(lists))
    merged = connected_components(links)
    if any_long():
        merged = connected_components(links.unionByName(links_in(blocks_of_strangers(lists, merged))))
    of_class = classes.select("set_key", F.col("first.id").alias("node")).join(merged.hint("merge"), "node", "left").select(
        "set_key", F.coalesce("component", "node").alias("component")
    )
    return signed.join(of_class.hint("merge"), "set_key", "left").select(
        F.col("id").alias(id_column),
        "n_shingles",
        F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id"),
    ).withColumn("kept", F.col(id_column).eqNullSafe(F.col("component_id")))


def without_near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents, all columns unchanged, with one of each group of near duplicates."""
    groups = near_duplicate_groups(documents, id_column, text_column)
    dropped = written(groups.where(~F.col("kept")).select(id_column), "near-copies")
    doubtful, others = split_by_key(documents, F.col(id_column).cast("bigint"), dropped)
    return others.unionByName(doubtful.join(dropped.hint("merge"), id_column, "left_anti").select(documents.columns))


def near_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of nearly identical documents (three-word shingles, similarity 0.85) and which one of each stays."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return near_duplicate_groups(documents, width=3, threshold_percent=85)
