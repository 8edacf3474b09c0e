"""Packing tokenized documents into sequences of a fixed length.

Documents become token ids with an end id each; only those longer than a sequence are
cut.  Pieces are placed by the sum-of-squares rule (Csirik et al., 2006): each goes
where the squared numbers of open sequences per remaining gap add up to least, which
keeps a mix of gaps open for whatever comes next.  Longer pieces go first, and once
the open sequences have room for all that is left, a new one is opened only for a
piece that fits nowhere.

Pieces are dealt into blocks by hash and every block is packed by itself, so the work
spreads over the cluster; a block leaves a fraction of a percent of its room unused.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sieve.llm.chunks import ChunkLists, flattened, ranges
from sieve.llm.words import Words, slices, split_words
from sieve.llm.workers import tidy

SEQUENCE = 4096
END_ID = 1
BLOCK = 8_192
# Words whose ids are laid out at once, which bounds a worker's memory.
WORDS_AT_ONCE = 1 << 17
# Text bytes a worker tokenizes at once, for the same reason.
TEXT_AT_ONCE = 2 << 20


class WordTokenizer:
    """Token ids of whole texts, tokenizing each distinct part of a word once.

    For tokenizers that drop white space, so that no token spans two words.  Ids of
    parts seen before are kept up to a bound.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        split = json.loads(self.tokenizer.pre_tokenizer.__getstate__())["pretokenizers"][0]
        # Only used on words of ASCII characters, where these classes say the same and match faster.
        self.parts = f"({split['pattern']['Regex']})".replace(r"\p{L}", "A-Za-z").replace(r"\p{N}", "0-9")
        self.lists = ChunkLists(lambda parts: flattened(map(self.part_ids, parts)))

    def part_ids(self, part: str) -> list[int]:
        if part.isascii() and part.isprintable() and "<" not in part:
            return [t.id for t in self.tokenizer.model.tokenize(part)]
        return self.tokenizer.encode(part, add_special_tokens=False).ids

    def split(self, words: pa.Array) -> Words:
        """The parts of each word that the tokenizer treats by themselves.

        Printable ASCII is left alone by its normaliser but for the case.  Of other words
        only closing punctuation is split off, and none that may hold a special token or a
        dotted capital I, which leaves a mark that joins what follows.
        """
        lowered = pc.ascii_lower(words)
        odd = pc.invert(pc.ascii_is_alpha(words))
        plain = pc.replace_with_mask(odd, odd, pc.match_substring_regex(words.filter(odd), "^[!-;=-~]+$"))
        other = pc.and_not(odd, plain)
        fine = pc.replace_substring_regex(lowered.filter(plain), self.parts, r"\1 ")
        closed = pc.replace_substring_regex(words.filter(other), r"^([^<İ]*[^\PLİ])([!-/:;=-@\[-`{-~]+)$", r"\1 \2")
        return split_words(pc.replace_with_mask(pc.replace_with_mask(lowered, plain, fine), other, closed), lower=False)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in one array, each text closed by END_ID, and where each text ends."""
        words = split_words(texts, lower=False)
        parts = self.split(words.vocabulary)
        # Ids of every distinct word, then one more entry for the end id.
        store, ends = self.lists.laid_out(self.lists.rows_of(parts))
        store = np.append(store.astype(np.uint32), np.uint32(END_ID))
        closed = np.append(ends[parts.offsets], len(store))
        stops = words.offsets[1:] + np.arange(len(texts))
        entries = np.full(len(words.codes) + len(texts), len(words.vocabulary), np.int32)
        inner = np.ones(len(entries), bool)
        inner[stops] = False
        entries[inner] = words.codes
        first, count = closed[:-1], np.diff(closed)
        after = np.cumsum(count[entries])
        ids = np.empty(after[-1] if len(after) else 0, np.uint32)
        for start in range(0, len(entries), WORDS_AT_ONCE):
            part = entries[start : start + WORDS_AT_ONCE]
            end = after[start + len(part) - 1]
            ids[after[start] - count[part[0]] : end] = store[ranges(first[part], count[part])]
        return ids, after[stops]


_tokenizers: dict[str, WordTokenizer] = {}


def token_pieces(documents: DataFrame, tokenizer_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, piece, start, length, tokens): documents as little-endian 32-bit ids, cut only above SEQUENCE.

    A null or empty text is its end id alone.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Python workers serve many tasks; what one has learnt about words helps the next.
        tokenizer = _tokenizers.get(tokenizer_file) or _tokenizers.setdefault(tokenizer_file, WordTokenizer(tokenizer_file))
        for batch in slices(batches, "text", TEXT_AT_ONCE):
            ids, ends = tokenizer.encode(batch.column("text"))
            lengths = np.diff(ends, prepend=0)
            pieces = -(-lengths // SEQUENCE)
            owner = np.repeat(np.arange(len(ends)), pieces)
            number = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = number * SEQUENCE
            length = np.minimum(lengths[owner] - start, SEQUENCE)
            offsets = np.concatenate(([0], np.cumsum(length * 4))).astype(np.int32)
            tokens = pa.Array.from_buffers(
                pa.binary(), len(owner), [None, pa.py_buffer(offsets), pa.py_buffer(ids.astype("<u4"))]
            )
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(owner)), pa.array(number, pa.int32()), pa.array(start), pa.array(length), tokens],
                ["id", "piece", "start", "length", "tokens"],
            )

    rows = documents.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text"))
    cut_rows = rows.mapInArrow(tidy(cut), "id bigint, piece int, start bigint, length bigint, tokens binary")
    return cut_rows.withColumnRenamed("id", id_column)


def place(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each length (1 to SEQUENCE) by the sum-of-squares rule."""
    open_by_gap: list[list[int]] = [[] for _ in range(SEQUENCE + 1)]
    number = np.zeros(SEQUENCE + 1, np.int64)
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    left, room, used = int(lengths.sum()), 0, 0
    never = np.int64(1) << 40
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        # Change of the sum when a sequence with gap size + k gets this piece.
        here = number[size:]
        change = np.where(here > 0, 2 * (number[: SEQUENCE + 1 - size] - here) + 2, never)
        if here[0]:
            change[0] = 1 - 2 * here[0]  # filled up: no gap remains to be counted
        gap = size + int(change.argmin())
        fits = number[gap] > 0
        if fits and (left <= room or change[gap - size] <= 2 * number[SEQUENCE - size] + 1):
            chosen = open_by_gap[gap].pop()
            number[gap] -= 1
            room -= size
        else:
            chosen, gap, used = used, SEQUENCE, used + 1
            room += SEQUENCE - size
        bins[i], offsets[i] = chosen, SEQUENCE - gap
        if gap > size:
            open_by_gap[gap - size].append(chosen)
            number[gap - size] += 1
        left -= size
    return bins, offsets


def blocks_for(documents: DataFrame, text_column: str = "text") -> int:
    """How many blocks of about BLOCK pieces the documents make, at three bytes a token."""
    size = F.coalesce(F.octet_length(text_column), F.lit(0))
    rows, more = documents.agg(F.count("*"), F.coalesce(F.sum(F.floor(size / (3 * SEQUENCE))), F.lit(0))).first()
    return max(1, -(-(rows + more) // BLOCK))


def packed(pieces: DataFrame, blocks: int, id_column: str = "doc_id") -> DataFrame:
    """``pieces`` (see token_pieces; further columns pass through) with sequence_id and offset."""
    dealt = pieces.withColumn("sequence_id", F.pmod(F.xxhash64(id_column, "piece"), F.lit(blocks)))
    schema = dealt.withColumn("offset", F.lit(0).cast("bigint")).schema

    def pack(block: pa.Table) -> pa.Table:
        # Only the lengths are put in order: the tokens are nearly all of a block, and would be copied.
        order = pc.sort_indices(block, [(id_column, "ascending"), ("piece", "ascending")]).to_numpy()
        bins, offsets = np.empty(len(order), np.int64), np.empty(len(order), np.int64)
        bins[order], offsets[order] = place(block.column("length").to_numpy()[order])
        at = block.schema.get_field_index("sequence_id")
        first = block.column(at)[0].as_py() << 32
        return block.set_column(at, "sequence_id", pa.array(first + bins)).append_column("offset", pa.array(offsets))

    return dealt.groupBy("sequence_id").applyInArrow(pack, schema)


def packed_sequences(documents: DataFrame, tokenizer_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The packed pieces with their tokens; sorted by offset, those of one sequence_id are a training sequence."""
    pieces = token_pieces(documents, tokenizer_file, id_column, text_column)
    return packed(pieces, blocks_for(documents, text_column), id_column)


def tokenizer_path(folder: str | None = None) -> str:
    """The word tokenizer in ``folder`` (default: the environment's TOKENIZER_DIR)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packing_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document's tokens go when all documents are packed into sequences of 4,096."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    pieces = token_pieces(documents, tokenizer_path()).withColumn("ids_crc32", F.crc32("tokens")).drop("tokens")
    return packed(pieces, blocks_for(documents)).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )
