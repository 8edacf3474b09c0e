"""Aligning the tokens of two tokenizers on the bytes they share.

A byte-level and a sentence-piece vocabulary cut the same text differently.  Where a token
of each ends at the same byte, the text is cut into a group, the smallest stretch that both
cover with whole tokens.  The ends of one tokenizer are looked up among those of the other;
the common ones, in order, slice both lists of ids, and within each slice every two tokens
that overlap are linked.  Across all documents it is then counted how many hold each linked
pair, which tells what a token of one vocabulary usually is in the other.

The text is tokenized with one space before it, which sentence-piece adds by itself.

Defined results: a text has no tokens if it is null or empty, or if the tokens of either
side don't spell it byte for byte (normalised characters, say); special tokens' names are
ordinary text; repeated rows and ids count once for each row; an empty table gives an
empty one.  Work is done per distinct chunk of text (see chunks.py) and spread by rows.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from sieve.llm.chunks import ChunkLists, ranges, split_chunks
from sieve.llm.lookups import looked_up
from sieve.llm.words import slices
from sieve.session import written

# Pairs in most documents are looked up from a broadcast of this many rows (a few megabytes).
FREQUENT_PAIRS = 1 << 18
# Text bytes aligned at once; ids, ends and links take many times their room.
SLICE = 4 << 20
# Chunks read as one text; tokenizers take longer for each byte of a long one.
READ_AT_ONCE = 2_500
ALIGNED_SCHEMA = (
    "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, links array<struct<a: int, b: int, times: int>>"
)


def byte_level_alphabet() -> dict[str, int]:
    """The byte each character stands for in byte-level vocabularies: visible Latin-1
    characters stand for themselves, characters from U+0100 on for the other bytes in order."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(others)}


def shared_groups(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where tokens of both sides end at the same byte: how many tokens of either side lie before.

    These numbers slice both lists of tokens into groups.
    """
    a_index = dict(zip(a_ends.tolist(), range(1, len(a_ends) + 1)))
    b_index = dict(zip(b_ends.tolist(), range(1, len(b_ends) + 1)))
    common = sorted(a_index.keys() & b_index.keys())
    return tuple(np.fromiter(map(index.__getitem__, common), np.int64, len(common)) for index in (a_index, b_index))


def overlaps(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of tokens that overlap: each stretch between neighbouring ends lies in one of either side."""
    ends = np.union1d(a_ends, b_ends)
    return np.searchsorted(a_ends, ends), np.searchsorted(b_ends, ends)


class Vocabulary:
    """The bytes that the ids of one tokenizer stand for."""

    def __init__(self, tokens: list[bytes]):
        self.lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)

    def __len__(self) -> int:
        return len(self.lengths)

    def spell(self, ids: np.ndarray) -> bytes:
        return self.bytes[ranges(self.starts[ids], self.lengths[ids])].tobytes()


class AlignedChunks(ChunkLists):
    """For each chunk its linked pairs as numbers; beside them its sizes and its groups as text."""

    def __init__(self, byte_level_file: str, piece_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.a, self.b = Tokenizer.from_file(byte_level_file), SentencePieceProcessor(model_file=piece_file)
        self.a.encode_special_tokens = True
        alphabet = byte_level_alphabet()
        names = map(self.a.id_to_token, range(self.a.get_vocab_size()))
        self.a_ids = Vocabulary([bytes(alphabet.get(c, 0) for c in name or "") for name in names])
        self.b_ids = Vocabulary([
            bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(map(self.b.id_to_piece, range(self.b.vocab_size())))
        ])
        super().__init__(self.align, most=200_000)
        self.sizes = np.empty((0, 5), np.int64)  # tokens of either side, groups, links, 1 if not spelt alike
        self.groups = pa.array([], pa.large_string())

    def keep(self, names: list[str]) -> None:
        rows = np.fromiter(map(self.rows.__getitem__, names), np.int64, len(names))
        self.sizes, self.groups = self.sizes[rows], self.groups.take(pa.array(rows))
        super().keep(names)

    def tokens(self, chunks: list[str]) -> list[tuple[np.ndarray, ...]]:
        """Ids of both sides and their numbers per chunk, read as one text; none for chunks not spelt alike."""
        if len(chunks) > READ_AT_ONCE:
            return self.halves(chunks)
        text = "".join(chunks)
        a = np.array(self.a.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.int64)
        # Sentence-piece adds the first space by itself, but not to an empty text.
        b = np.array(self.b.encode(text[1:]) or [self.b.piece_to_id("▁")], np.int64)
        if self.a_ids.spell(a) == self.b_ids.spell(b) == text.encode():
            ends = np.cumsum(pc.binary_length(pa.array(chunks)).to_numpy())
            stops = [np.searchsorted(np.cumsum(side.lengths[ids]), ends) + 1 for side, ids in ((self.a_ids, a), (self.b_ids, b))]
            return [(a, b, *(np.diff(stop, prepend=0) for stop in stops), np.zeros(len(chunks), np.int64))]
        if len(chunks) == 1:
            return [(a[:0], b[:0], np.array([0]), np.array([0]), np.array([1]))]
        return self.halves(chunks)

    def halves(self, chunks: list[str]) -> list[tuple[np.ndarray, ...]]:
        half = len(chunks) // 2
        return self.tokens(chunks[:half]) + self.tokens(chunks[half:])

    def align(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The linked pairs of chunks, each of which starts with a space; a pair's number is a * (ids of b) + b."""
        # A chunk that ends in white space can only be the last of those read as one text.
        stops = [*(i for i, chunk in enumerate(chunks[:-1], 1) if chunk[-1].isspace()), len(chunks)]
        read = [part for start, stop in zip([0, *stops], stops) for part in self.tokens(chunks[start:stop])]
        a, b, a_counts, b_counts, wrong = map(np.concatenate, zip(*read))
        a_ends, b_ends = np.cumsum(self.a_ids.lengths[a]), np.cumsum(self.b_ids.lengths[b])
        a_stops, b_stops = shared_groups(a_ends, b_ends)
        a_linked, b_linked = overlaps(a_ends, b_ends)
        chunk_of = np.repeat(np.arange(len(chunks)), a_counts)
        groups, links = (np.bincount(chunk_of[at], minlength=len(chunks)) for at in (a_stops - 1, a_linked))
        self.sizes = np.concatenate((self.sizes, np.stack([a_counts, b_counts, groups, links, wrong], 1)))
        spelt = pc.binary_join_element_wise(_joined(a, a_stops), _joined(b, b_stops), "|")
        spelt = pc.binary_join_element_wise(spelt, "", ";").cast(pa.large_string())
        self.groups = pa.concat_arrays([self.groups, _stretches(spelt, np.concatenate(([0], np.cumsum(groups))))])
        return a[a_linked] * len(self.b_ids) + b[b_linked], links

    def documents(self, texts: pa.Array) -> list[pa.Array]:
        """The columns of ALIGNED_SCHEMA for all texts."""
        filled = pc.greater(pc.fill_null(pc.binary_length(texts), 0), 0)
        chunks = split_chunks(pc.if_else(filled, pc.binary_join_element_wise("", texts, " "), ""))
        rows, offsets = self.rows_of(chunks), chunks.offsets
        wrong = _sums(self.sizes[rows, 4], offsets) > 0
        if wrong.any():
            rows = rows[~np.repeat(wrong, np.diff(offsets))]
            offsets = np.concatenate(([0], np.cumsum(np.where(wrong, 0, np.diff(offsets)))))
        groups = _stretches(self.groups.take(pa.array(rows)), offsets)
        pairs, ends = self.laid_out(rows)
        owner = np.repeat(np.arange(len(texts)), np.diff(ends[offsets]))
        # One number for a text and a pair, so that one sort finds the pairs of every text.
        held, times = np.unique(owner * (len(self.a_ids) * len(self.b_ids)) + pairs, return_counts=True)
        owner, pairs = np.divmod(held, len(self.a_ids) * len(self.b_ids))
        sides = [side.astype(np.int32) for side in np.divmod(pairs, len(self.b_ids))]
        links = pa.StructArray.from_arrays([*sides, times.astype(np.int32)], ["a", "b", "times"])
        starts = np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32)
        return [
            *(pa.array(_sums(self.sizes[rows, k], offsets)) for k in range(4)),
            pc.ascii_rtrim(groups, ";").cast(pa.string()),
            pa.ListArray.from_arrays(pa.array(starts), links),
        ]


def _sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate(([0], np.cumsum(values)))[offsets])


def _joined(ids: np.ndarray, stops: np.ndarray) -> pa.Array:
    """The ids before each stop, back to the one before, as text with commas."""
    offsets = pa.array(np.concatenate(([0], stops)), pa.int32())
    return pc.binary_join(pa.ListArray.from_arrays(offsets, pa.array(ids).cast(pa.string())), ",")


def _stretches(texts: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Texts from each offset up to the next as one text; they lie end to end already."""
    if not len(texts):
        return pa.array([""] * (len(offsets) - 1), pa.large_string())
    _, ends, data = texts.buffers()
    return pa.Array.from_buffers(
        pa.large_string(), len(offsets) - 1, [None, pa.py_buffer(np.frombuffer(ends, np.int64)[offsets]), data]
    )


_aligners: dict[tuple[str, str], AlignedChunks] = {}


def aligned_documents(
    documents: DataFrame, byte_level_file: str, piece_file: str, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """(id, n_a, n_b, n_groups, n_links, groups, links) for every whole text.

    ``groups`` reads ``a1,a2|b1;a3|b2,b3``: the ids of both sides, group by group.  ``links``
    has each pair of ids that overlap somewhere in the text, and how many times.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Python workers serve many tasks; what one has learnt about chunks helps the next.
        key = (byte_level_file, piece_file)
        aligner = _aligners.get(key) or _aligners.setdefault(key, AlignedChunks(*key))
        for batch in slices(batches, "text", SLICE):
            columns = [batch.column("id"), *aligner.documents(batch.column("text"))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_a", "n_b", "n_groups", "n_links", "groups", "links"])

    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(align, f"id {kind}, {ALIGNED_SCHEMA}").withColumnRenamed("id", id_column)


def with_pair_counts(aligned: DataFrame, frequent: int = FREQUENT_PAIRS) -> DataFrame:
    """``aligned`` with n_best and count_sum in place of its column ``links``.

    A pair's count is the number of rows that hold it.  count_sum adds the counts of all
    links of a row; n_best is how many of them have the highest count of their first id.
    Only the ``frequent`` most common pairs are broadcast; links of all others are shuffled
    to their counts, so neither a common pair nor a large vocabulary burdens one task.
    """
    rows = written(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned-tokens")
    links = rows.select("row", F.inline("links"))
    highest = F.max("held").over(Window.partitionBy("a"))
    counts = links.groupBy("a", "b").agg(F.count("*").alias("held"))
    counts = written(counts.withColumn("best", (F.col("held") == highest).cast("int")), "token-pairs")
    sums = looked_up(links, counts, ["a", "b"], "held", frequent).groupBy("row").agg(
        F.sum(F.col("times") * F.col("best")).alias("n_best"), F.sum(F.col("times") * F.col("held")).alias("count_sum")
    )
    return rows.drop("links").join(sums, "row", "left").drop("row").fillna(0, ["n_best", "count_sum"])


def tokenizer_paths(folder: str | None = None) -> tuple[str, str]:
    """The byte-level and the sentence-piece tokenizer in ``folder`` (default: the environment's TOKENIZER_DIR)."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def alignment_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the two tokenizers' tokens correspond in every document, and how usual its links are."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    aligned = aligned_documents(documents, *tokenizer_paths()).withColumn("groups_sha256", digest).drop("groups")
    return with_pair_counts(aligned).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )
