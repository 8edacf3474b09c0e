"""A trigram language model with interpolated modified Kneser-Ney smoothing.

Spark counts word triples over all training documents.  Tasks combine the triples of
their own documents first and send one compact record per shard; a shard holds all
triples that begin with certain word pairs, so it can settle their counts by itself.
It passes on how many different words precede each pair, from which shards by first
word settle the pairs, and those in turn the words.  The model is a folder of sorted
hash arrays.  Workers map them into memory: its size is bounded by disk, not by
memory, and nothing of it passes through the driver but a few totals and a bounded list
of the most frequent words, which have short codes while counts are shuffled.

A text is a sequence of words, A-Z in lower case, closed by an end token.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sieve.llm.arrays import is_mounted
from sieve.llm.hash_tables import HashTables, store_table
from sieve.llm.words import Words, mix, slices, split_words
from sieve.llm.workers import tidy
from sieve.session import scratch_path

END = np.uint64(0x51ED270B7F3A1C95)
START = np.uint64(0xA24BAED4963EE407)
# Word triples held before they are combined and sent on.
HELD_TRIPLES = 4_000_000
# The most frequent words have fixed short codes while counts are shuffled: 1 MB for every worker.
CODED_WORDS = 1 << 17


def word_hashes(words: Words) -> np.ndarray:
    """48 bits for every distinct word: among a billion words, one in 280,000 shares its hash."""
    return words.hashes() >> np.uint64(16)


def token_stream(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(word before the previous one, previous word, word, text index) for every token, end tokens included, as hashes."""
    words = split_words(texts)
    hashes = word_hashes(words)[words.codes] if len(words.codes) else np.empty(0, np.uint64)
    ends = words.offsets[1:] + np.arange(len(texts))
    tokens = np.full(len(hashes) + len(texts), END, np.uint64)
    inner = np.ones(len(tokens), bool)
    inner[ends] = False
    tokens[inner] = hashes
    before = np.concatenate(([START], tokens[:-1]))
    before[1:][ends[:-1]] = START
    earlier = np.where(before == START, START, np.concatenate(([START], before[:-1])))
    return earlier, before, tokens, np.repeat(np.arange(len(texts)), np.diff(words.offsets) + 1)


def context(earlier: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Hash of the two words before a word."""
    return mix(mix(earlier ^ END) + before)


def pair_keys(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Hash of a word and what comes before it; the top 16 bits depend on the latter alone."""
    first = mix(before)
    return (first & np.uint64(0xFFFF << 48)) | (mix(first + mix(word ^ END)) >> np.uint64(16))


def grouped(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(order that sorts the values, distinct values, where each begins in that order)."""
    order = np.argsort(values)
    ascending = values[order]
    first = np.flatnonzero(np.concatenate(([True], ascending[1:] != ascending[:-1]))) if len(values) else np.empty(0, np.int64)
    return order, ascending[first], first


def combined(before: np.ndarray, word: np.ndarray, *counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Equal pairs with their counts added up, in the order of their keys, and where each was found."""
    order, _, first = grouped(pair_keys(before, word))
    totals = [np.add.reduceat(c[order], first) if len(first) else c for c in counts]
    return before[order[first]], word[order[first]], *totals, order[first]


def store_level(folder: str, level: str, shard: int, before: np.ndarray, word: np.ndarray, counts: np.ndarray) -> list[int]:
    """Write a shard's combined pairs and the totals by first part; returns how many pairs count 1 to 4."""
    keys = pair_keys(before, word)
    once = counts == 1
    store_table(folder, f"{level}-once-{shard}", keys[once])
    store_table(folder, f"{level}-{shard}", keys[~once], counts[~once])
    order, firsts, at = grouped(before)
    stats = np.stack([np.add.reduceat(x[order].astype(np.int64), at) for x in (counts, once, counts == 2, counts > 2)], axis=1)
    single = stats[:, 0] == 1
    store_table(folder, f"{level}-firsts-once-{shard}", firsts[single])
    store_table(folder, f"{level}-firsts-{shard}", firsts[~single], stats[~single])
    return [int((counts == k).sum()) for k in range(1, 5)]


def packed(values: np.ndarray) -> bytes:
    """Unsigned integers compressed byte plane by byte plane, as most are small."""
    planes = values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def unpacked(data: bytes, kind: type) -> np.ndarray:
    planes = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), codec="zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


RUNS_SCHEMA = "shard int, parts array<binary>, of_counts array<bigint>"


def frequent_words(texts: DataFrame) -> np.ndarray:
    """Hashes of up to CODED_WORDS words of the column ``text``, frequent ones first, and the marks for starts and ends.

    Every task reports only words that make up a CODED_WORDS-th of its own words, so both
    what it sends and what reaches the driver are bounded.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, counts = np.empty(0, np.uint64), np.empty(0, np.int64)
        for batch in slices(batches, "text"):
            words = split_words(batch.column("text"))
            found = np.bincount(words.codes, minlength=len(words.vocabulary)).astype(np.int64)
            order, hashes, at = grouped(np.concatenate((hashes, word_hashes(words))))
            counts = np.add.reduceat(np.concatenate((counts, found))[order], at) if len(at) else counts
        often = counts * CODED_WORDS >= max(counts.sum(), 1)
        yield pa.RecordBatch.from_arrays([pa.array(hashes[often].astype(np.int64)), pa.array(counts[often])], ["word", "n"])

    totals = texts.mapInArrow(tidy(count), "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    top = totals.orderBy(F.desc("n"), "word").limit(CODED_WORDS).collect()
    return np.concatenate(([START, END], np.array([r["word"] for r in top], np.uint64)))


class WordCodes:
    """Short codes for word hashes: fixed ones for ``frequent`` words, others for each batch."""

    def __init__(self, frequent: np.ndarray):
        self.frequent = frequent
        self.order = np.argsort(frequent)
        self.ascending = frequent[self.order]

    def coded(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(distinct hashes without a fixed code, code of each hash).

        The more frequent of them come first and equally frequent ones ascend, so most codes
        are small and most steps from one distinct hash to the next are, too.
        """
        names, codes, counts = np.unique(hashes, return_inverse=True, return_counts=True)
        at = np.minimum(np.searchsorted(self.ascending, names), len(self.ascending) - 1)
        fixed = self.ascending[at] == names
        code = self.order[at]
        others = np.flatnonzero(~fixed)
        others = others[np.argsort(-np.frexp(counts[others])[1], kind="stable")]
        code[others] = len(self.frequent) + np.arange(len(others))
        return names[others], code[codes]


def steps(values: np.ndarray) -> np.ndarray:
    """Differences from one value to the next, starting at 0; a cumulative sum restores the values."""
    return np.diff(values, prepend=values.dtype.type(0))


def ascending_order(columns: list[np.ndarray]) -> np.ndarray:
    """The order of rows by several columns of small numbers, the first one foremost."""
    bits = [int(c.max(initial=0)).bit_length() for c in columns]
    if sum(bits) > 63:
        return np.lexsort(columns[::-1])
    # One number for each row sorts many times faster than several.
    key = np.zeros(len(columns[0]), np.int64)
    for column, width in zip(columns, bits):
        key = key << width | column
    return np.argsort(key)


def runs_batch(words: WordCodes, shard: int, heads: list[np.ndarray], word: np.ndarray, counts: list[np.ndarray], of_counts: list[int]) -> pa.RecordBatch:
    """Word tuples for a shard, in the order of their codes.  Equal ``heads`` are named once, with their number."""
    names, codes = words.coded(np.concatenate([*heads, word]))
    *head_codes, word_codes = np.split(codes, len(heads) + 1)
    order = ascending_order([*head_codes, word_codes])
    head_codes = [c[order] for c in head_codes]
    first = np.flatnonzero(np.concatenate(([True], np.any([c[1:] != c[:-1] for c in head_codes], axis=0))))
    leading, *others = (c[first] for c in head_codes)
    numbers = [steps(leading), *others, np.diff(np.append(first, len(word))), word_codes[order]]
    parts = [packed(steps(names)), *(packed(n.astype(np.uint32)) for n in numbers), *(packed(c[order].astype(np.uint64)) for c in counts)]
    columns = [pa.array([shard], pa.int32()), pa.array([parts], pa.list_(pa.binary())), pa.array([of_counts], pa.list_(pa.int64()))]
    return pa.RecordBatch.from_arrays(columns, ["shard", "parts", "of_counts"])


def from_runs(words: WordCodes, rows: list[dict], heads: int) -> list[np.ndarray]:
    """The heads, words and counts of all ``rows`` made by runs_batch."""
    found = []
    for row in rows:
        names = np.concatenate((words.frequent, np.cumsum(unpacked(row["parts"][0], np.uint64), dtype=np.uint64)))
        leading, *others, runs, word = (unpacked(part, np.uint32) for part in row["parts"][1 : heads + 3])
        firsts = [np.cumsum(leading, dtype=np.int64), *others]
        counts = [unpacked(part, np.int64) for part in row["parts"][heads + 3 :]]
        found.append([*(np.repeat(names[f], runs) for f in firsts), names[word], *counts])
    return [np.concatenate(x) for x in zip(*found)]


def discounts(of_counts: list[int]) -> np.ndarray:
    """Modified Kneser-Ney discounts for counts of 1, 2 and more, from how many pairs occur 1 to 4 times."""
    n1, n2, n3, n4 = (float(n) for n in of_counts)
    y = n1 / (n1 + 2 * n2) if n1 and n2 else 0.5
    raw = [1 - 2 * y * n2 / n1 if n1 else y, 2 - 3 * y * n3 / n2 if n2 else 2 * y, 3 - 4 * y * n4 / n3 if n3 else 3 * y]
    return np.array([0.0, *(min(max(d, 0.1), k - 0.1) for k, d in enumerate(raw, 1))])


@dataclass
class KneserNeyModel:
    """Where the arrays lie, how many shards they have, and the totals of the training text."""

    folder: str
    shards: int
    tokens: int
    types: int
    pair_types: int
    triple_discounts: np.ndarray
    pair_discounts: np.ndarray
    word_discounts: np.ndarray
    word_classes: np.ndarray


def train(documents: DataFrame, text_column: str = "text") -> KneserNeyModel:
    """Count all ``documents`` and write the model below the session's checkpoint folder."""
    spark = documents.sparkSession
    folder = scratch_path(spark, "language-model")
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shards = 1 << min(16, max(3, (partitions - 1).bit_length()))
    shift = np.uint64(64 - (shards - 1).bit_length())

    texts = documents.select(F.col(text_column).alias("text"))
    frequent = spark.sparkContext.broadcast(frequent_words(texts))

    def triples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordCodes(frequent.value)
        held: list[tuple] = []
        size = 0

        def sent() -> Iterator[pa.RecordBatch]:
            # Shard by shard, so that little is held besides the triples themselves.
            for shard in range(shards):
                parts = [[x[cuts[shard] : cuts[shard + 1]] for x in found] for *found, cuts in held]
                earlier, before, word, counts = (np.concatenate(x) for x in zip(*parts))
                if len(word):
                    _, word, counts, at = combined(context(earlier, before), word, counts)
                    yield runs_batch(words, shard, [earlier[at], before[at]], word, [counts], [])

        for batch in slices(batches, "text"):
            earlier, before, word, _ = token_stream(batch.column("text"))
            both, word, counts, at = combined(context(earlier, before), word, np.ones(len(word), np.int64))
            cuts = np.searchsorted(pair_keys(both, word) >> shift, np.arange(shards + 1))
            held.append((earlier[at], before[at], word, counts, cuts))
            size += len(word)
            if size > HELD_TRIPLES:
                yield from sent()
                held, size = [], 0
        if held:
            yield from sent()

    def settle_triples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordCodes(frequent.value)
        for shard, rows in by_shard(batches):
            earlier, before, word, counts = from_runs(words, rows, 2)
            _, word, counts, at = combined(context(earlier, before), word, counts)
            earlier, before = earlier[at], before[at]
            of_counts = store_level(folder, "triples", shard, context(earlier, before), word, counts)
            # A pair counts once for each different word before it.
            before, word, counts, seen, _ = combined(before, word, np.ones(len(word), np.int64), counts)
            cuts = np.searchsorted(pair_keys(before, word) >> shift, np.arange(shards + 1))
            for other in np.flatnonzero(np.diff(cuts)):
                part = slice(cuts[other], cuts[other + 1])
                yield runs_batch(words, int(other), [before[part]], word[part], [counts[part], seen[part]], of_counts)
                of_counts = [0] * 4

    def settle_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = WordCodes(frequent.value)
        for shard, rows in by_shard(batches):
            of_triples = np.sum([r["of_counts"] for r in rows], axis=0).tolist()
            before, word, counts, tokens, _ = combined(*from_runs(codes, rows, 1))
            of_counts = store_level(folder, "pairs", shard, before, word, counts) + of_triples
            order, words, at = grouped(word)
            seen, follows = np.add.reduceat(tokens[order], at), np.diff(np.append(at, len(word)))
            target = (mix(words) >> shift).astype(np.int32)
            order = np.argsort(target, kind="stable")
            cuts = np.searchsorted(target[order], np.arange(shards + 1))
            for other in np.flatnonzero(np.diff(cuts)):
                some = order[cuts[other] : cuts[other + 1]]
                yield word_batch(int(other), words[some], seen[some], follows[some], [0] * 8)
            yield word_batch(0, words[:0], seen[:0], follows[:0], of_counts)

    def settle_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, rows in by_shard(batches):
            word = np.concatenate([np.cumsum(unpacked(r["word"], np.uint64), dtype=np.uint64) for r in rows])
            seen, follows = (np.concatenate([unpacked(r[c], np.int64) for r in rows]) for c in ("seen", "follows"))
            of_higher = np.sum([r["of_counts"] for r in rows], axis=0)
            order, words, at = grouped(word)
            seen, follows = (np.add.reduceat(x[order].astype(np.int64), at) if len(at) else x for x in (seen, follows))
            store_table(folder, f"words-{shard}", words, np.stack((seen, follows), axis=1))
            of_words = [int((follows == k).sum()) for k in range(1, 5)]
            totals = [int(seen.sum()), len(words), int(follows.sum()), *of_words, *map(int, of_higher)]
            yield pa.RecordBatch.from_arrays([pa.array([shard], pa.int32()), pa.array([totals], pa.list_(pa.int64()))], ["shard", "totals"])

    counted = texts.mapInArrow(tidy(triples), RUNS_SCHEMA)
    followed = counted.repartition(shards, "shard").sortWithinPartitions("shard").mapInArrow(tidy(settle_triples), RUNS_SCHEMA)
    settled = followed.repartition(shards, "shard").sortWithinPartitions("shard").mapInArrow(
        tidy(settle_pairs), "shard int, word binary, seen binary, follows binary, of_counts array<bigint>"
    )
    totals = settled.repartition(shards, "shard").sortWithinPartitions("shard").mapInArrow(tidy(settle_words), "shard int, totals array<bigint>")
    # One row per shard comes back, each with fifteen numbers.
    sums = np.sum([np.zeros(15, np.int64), *(r["totals"] for r in totals.collect())], axis=0)
    return KneserNeyModel(
        folder, shards, int(sums[0]), int(sums[1]), int(sums[2]), discounts(sums[11:15]), discounts(sums[7:11]), discounts(sums[3:7]),
        np.array([0, sums[3], sums[4], sums[1] - sums[3] - sums[4]], float),
    )


def word_batch(shard: int, words: np.ndarray, seen: np.ndarray, follows: np.ndarray, of_counts: list[int]) -> pa.RecordBatch:
    """Ascending ``words`` for a shard with their counts."""
    columns = [pa.array([packed(x)], pa.binary()) for x in (steps(words), seen.astype(np.int64), follows.astype(np.int64))]
    return pa.RecordBatch.from_arrays(
        [pa.array([shard], pa.int32()), *columns, pa.array([of_counts], pa.list_(pa.int64()))], ["shard", "word", "seen", "follows", "of_counts"]
    )


def by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[dict]]]:
    """The rows of each shard of a partition sorted by shard."""
    shard, rows = -1, []
    for batch in batches:
        for row in batch.to_pylist():
            if row["shard"] != shard and rows:
                yield shard, rows
                rows = []
            shard = row["shard"]
            rows.append(row)
    if rows:
        yield shard, rows


class Scorer:
    """Looks words and word pairs up in the mapped tables of a model."""

    def __init__(self, model: KneserNeyModel):
        self.model = model
        self.shift = np.uint64(64 - (model.shards - 1).bit_length())
        self.tables = HashTables(model.folder)

    def find(self, queries: np.ndarray, hashes: np.ndarray, tables: dict[str, int]) -> np.ndarray:
        """Stored values of each query in the first of ``tables`` (name: number of values) that has it, else zeros.

        The leading bits of ``hashes`` say in which shard a query is found.
        """
        shard_of = (hashes >> self.shift).astype(np.uint16)
        order = np.argsort(shard_of, kind="stable")
        sorted_queries = queries[order]
        found = np.zeros((len(queries), max(tables.values())), np.int64)
        cuts = np.concatenate(([0], np.cumsum(np.bincount(shard_of, minlength=self.model.shards))))
        for shard in np.flatnonzero(np.diff(cuts)):
            part = slice(cuts[shard], cuts[shard + 1])
            wanted, values = sorted_queries[part], found[part]
            missing = slice(None)
            for table, width in tables.items():
                values[missing, :width] = self.tables.look_up(f"{table}-{shard}", wanted[missing], width)
                missing = np.flatnonzero(values[:, 0] == 0)
        out = np.empty_like(found)
        out[order] = found
        return out

    def words(self, words: np.ndarray) -> np.ndarray:
        """(count, number of different words before it) of each word."""
        return self.find(words, mix(words), {"words": 2})

    def interpolated(self, level: str, before: np.ndarray, word: np.ndarray, discount: np.ndarray, lower: np.ndarray) -> np.ndarray:
        """P(word | before) by the counts of a level, with ``lower`` as the probability by shorter contexts."""
        keys = pair_keys(before, word)
        seen = self.find(keys, keys, {level: 1, f"{level}-once": 1})[:, 0]
        firsts, first = np.unique(before, return_inverse=True)
        total, once, twice, more = self.find(firsts, mix(firsts), {f"{level}-firsts": 4, f"{level}-firsts-once": 1}).T
        # What occurs once in all is stored without its counts.
        once = np.where(total == 1, 1, once)
        spared = once * discount[1] + twice * discount[2] + more * discount[3]
        back_off = np.where(total > 0, spared / np.maximum(total, 1), 1.0)
        direct = np.maximum(seen - discount[np.minimum(seen, 3)], 0) / np.maximum(total, 1)[first]
        return direct + back_off[first] * lower

    def log10_probability(self, earlier: np.ndarray, before: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(log10 P(word | earlier, before), training count of the word) for each token."""
        m = self.model
        distinct, code = np.unique(word, return_inverse=True)
        counts = self.words(distinct)
        follows = counts[:, 1]
        spare = (m.word_discounts @ m.word_classes) / max(m.pair_types, 1) if m.pair_types else 1.0
        single = np.maximum(follows - m.word_discounts[np.minimum(follows, 3)], 0) / max(m.pair_types, 1) + spare / (m.types + 1)
        pair = self.interpolated("pairs", before, word, m.pair_discounts, single[code])
        return np.log10(self.interpolated("triples", context(earlier, before), word, m.triple_discounts, pair)), counts[code, 0]


# The scorer with the copy of a model that a worker process made last, for its next tasks.
_copied: list[Scorer] = []


def scorer_of(model: KneserNeyModel) -> Scorer:
    """A scorer for a task.  Where the model can be mapped in place, nothing outlives the task."""
    if is_mounted(model.folder):
        return Scorer(model)
    if not _copied or _copied[0].model.folder != model.folder:
        _copied[:] = [Scorer(model)]
    return _copied[0]


def scored_texts(documents: DataFrame, model: KneserNeyModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, n_tokens, n_known, base_score, score, perplexity) of every whole text; null counts as empty.

    ``score`` is the model's log10 probability, ``base_score`` that of single words with
    half a count added to each.
    """

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = scorer_of(model)
        for batch in slices(batches, "text"):
            earlier, before, word, text = token_stream(batch.column("text"))
            n = batch.num_rows
            log, count = scorer.log10_probability(earlier, before, word)
            base = np.log10((count + 0.5) / (model.tokens + 0.5 * (model.types + 1)))
            tokens = np.bincount(text, minlength=n)
            score = np.bincount(text, log, n)
            columns = [tokens, np.bincount(text, count > 0, n).astype(np.int64), np.bincount(text, base, n), score, 10 ** (-score / tokens)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *map(pa.array, columns)], ["id", "n_tokens", "n_known", "base_score", "score", "perplexity"]
            )

    rows = documents.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text"))
    schema = "id bigint, n_tokens bigint, n_known bigint, base_score double, score double, perplexity double"
    return rows.mapInArrow(tidy(apply), schema).withColumnRenamed("id", id_column)


def fold(id_column: str, folds: int) -> Column:
    """A stable part from 0 to ``folds`` - 1 for each id."""
    return F.crc32(F.col(id_column).cast("string")) % folds


def perplexity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How probable every document is under a model of four fifths of all documents."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    model = train(documents.where(fold("doc_id", 5) != 1))
    return scored_texts(documents, model).select(
        "doc_id",
        (fold("doc_id", 5) == 1).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )
