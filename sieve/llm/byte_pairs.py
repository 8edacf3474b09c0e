"""Byte-level BPE encoding and decoding of whole documents, exact and in linear time.

BPE merges the pair of lowest rank again and again, which takes quadratic time on long
runs.  The same tokens follow from two facts: a row of tokens is the encoding of its
bytes exactly if every two neighbours are the encoding of theirs, and the encoding of
what lies behind a token boundary doesn't depend on what lies before it.  So an
Aho-Corasick automaton (over bytes as Latin-1 characters) finds the longest token ending
at each byte, and the text is covered from its end: the longest token compatible with its
right neighbour, else the next shorter one, else one step back.  A boundary that led
nowhere is never tried again, and what is known of two neighbours is remembered.

Defined results: a null or empty text has no tokens; special tokens' names in a text are
ordinary text; ids repeat and columns pass as they are; an empty table gives an empty one.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sieve.llm.chunks import ChunkLists, flattened, ranges, split_chunks
from sieve.llm.words import slices

# The split pattern published with the vocabulary; every match is encoded by itself.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
REMEMBERED_PAIRS = 1_000_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a file with one base64 token and its rank a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merged(piece: bytes, ranks: dict[bytes, int]) -> list[bytes]:
    """BPE as it is defined: merge the leftmost pair of lowest rank until no pair is a token."""
    parts = [piece[i : i + 1] for i in range(len(piece))]
    while len(parts) > 1:
        rank, at = min((ranks.get(a + b, len(ranks)), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
        if rank == len(ranks):
            break
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
    return parts


class BytePairCodec:
    """Token ids of texts and back, for one vocabulary of ranks 0, 1, 2 and so on."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.ranks, self.pattern = ranks, regex.compile(pattern)
        self.tokens = sorted(ranks, key=ranks.__getitem__)
        if [ranks[t] for t in self.tokens] != list(range(len(ranks))) or any(bytes([b]) not in ranks for b in range(256)):
            raise ValueError("the vocabulary needs ranks without gaps and a token for every byte")
        self.automaton = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self.automaton.add_word(token.decode("latin-1"), rank)
        self.automaton.make_automaton()
        # The longest token that ends a token, apart from itself; -1 for single bytes.
        self.shorter = [next((ranks[t[i:]] for i in range(1, len(t)) if t[i:] in ranks), -1) for t in self.tokens]
        self.lengths = np.fromiter(map(len, self.tokens), np.int64, len(self.tokens))
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(self.tokens), np.uint8)
        self.halves = [(i, i) for i in range(len(ranks))]
        for rank, token in enumerate(self.tokens):
            self.halves[rank] = self.last_merge(token) or (rank, rank)
        self.compatible: dict[tuple[int, int], bool] = {}
        self.chunks = ChunkLists(lambda chunks: flattened(map(self.encode, chunks)))

    def neighbours(self, left: int, right: int) -> bool:
        """Whether BPE leaves the two tokens as they are when they stand side by side."""
        known = self.compatible.get((left, right))
        if known is None:
            if len(self.compatible) >= REMEMBERED_PAIRS:
                self.compatible.clear()
            known = self.compatible[left, right] = self.stay_apart(left, right)
        return known

    def last_merge(self, token: bytes) -> tuple[int, int] | None:
        """The two tokens that BPE joins last to make this one; None for a single byte."""
        rank = self.ranks[token]
        for i in range(len(token) - 1, 0, -1):
            left, right = self.ranks.get(token[:i], rank), self.ranks.get(token[i:], rank)
            if left < rank and right < rank and self.stay_apart(left, right, rank):
                return left, right
        return None

    def stay_apart(self, left: int, right: int, below: int | None = None) -> bool:
        """Whether BPE merges nothing across the border of two tokens (by a rank under ``below``).

        Undoes the merges on both sides from the last to the first.  What stood at the border
        meanwhile must not have been a pair that came before the merge undone.
        """
        limit = len(self.ranks) if below is None else below
        while True:
            if self.ranks.get(self.tokens[left] + self.tokens[right], limit) < limit:
                return False
            # The later merge is undone first; at equal ranks the left one came first.
            a, b = self.halves[left], self.halves[right]
            if a[0] != left and (left > right or b[0] == right):
                limit, left = left, a[1]
            elif b[0] != right:
                limit, right = right + 1, b[0]
            else:
                return True

    def encode_piece(self, piece: bytes) -> list[int]:
        """The ids of one match of the split pattern."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        longest = np.full(len(piece) + 1, -1, np.int32)
        last = -1
        for end, token in self.automaton.iter(piece.decode("latin-1")):
            if end != last:  # the longest match at an end comes first
                longest[end + 1] = token
                last = end
        deadend = bytearray(len(piece) + 1)
        found: list[int] = []
        at = len(piece)
        token = int(longest[at])
        while at:
            while token < 0:  # nothing fits before this boundary, so shorten the token behind it
                deadend[at] = 1
                token = found.pop()
                at += len(self.tokens[token])
                token = self.shorter[token]
            start = at - len(self.tokens[token])
            if not deadend[start] and (not found or self.neighbours(token, found[-1])):
                found.append(token)
                at, token = start, int(longest[start])
            else:
                token = self.shorter[token]
        return found[::-1]

    def encode(self, text: str) -> list[int]:
        return [i for piece in self.pattern.findall(text) for i in self.encode_piece(piece.encode())]

    def encode_all(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and where each text starts and ends in it."""
        chunks = split_chunks(texts)
        ids, ends = self.chunks.laid_out(self.chunks.rows_of(chunks))
        return ids, ends[chunks.offsets]

    def decode_all(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all ids in one array, and where each id starts and ends in it."""
        lengths = self.lengths[ids]
        return self.bytes[ranges(self.starts[ids], lengths)], np.concatenate(([0], np.cumsum(lengths)))


_codecs: dict[str, BytePairCodec] = {}


def _codec(ranks_file: str) -> BytePairCodec:
    """Python workers serve many tasks; what one has learnt about a vocabulary helps the next."""
    return _codecs.get(ranks_file) or _codecs.setdefault(ranks_file, BytePairCodec(read_ranks(ranks_file)))


def _binary(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(values)]
    ).cast(pa.binary())


def encoded_documents(documents: DataFrame, ranks_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, n_tokens, tokens): every whole text as little-endian unsigned 32-bit ids."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(ranks_file)
        for batch in slices(batches, "text"):
            ids, ends = codec.encode_all(batch.column("text"))
            columns = [batch.column("id"), pa.array(np.diff(ends)), _binary(ids.astype("<u4"), ends * 4)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_tokens", "tokens"])

    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(encode, f"id {kind}, n_tokens bigint, tokens binary").withColumnRenamed("id", id_column)


def decoded_documents(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """``encoded`` with a column ``decoded``: the bytes that its column ``tokens`` stands for (null: none)."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(ranks_file)
        for batch in slices(batches, "tokens"):
            tokens = pc.fill_null(batch.column("tokens"), b"").cast(pa.large_binary())
            ids = np.frombuffer(b"".join(tokens.to_pylist()), "<u4")
            values, ends = codec.decode_all(ids)
            counts = pc.binary_length(tokens).to_numpy() // 4
            yield batch.append_column("decoded", _binary(values, ends[np.concatenate(([0], np.cumsum(counts)))]))

    return encoded.mapInArrow(decode, encoded.withColumn("decoded", F.lit(b"")).schema)


def ranks_path(folder: str | None = None) -> str:
    """The byte-level ranks in ``folder`` (default: the environment's TOKENIZER_DIR)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of all documents, with the digest of what their tokens decode to."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    tokens = decoded_documents(encoded_documents(documents, ranks_path()), ranks_path())
    return tokens.select(
        "doc_id",
        "n_tokens",
        F.sha2("tokens", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
