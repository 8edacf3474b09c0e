"""Language identification with unigram pieces, summed over all segmentations.

Every language has a probability for each piece of a fixed public vocabulary.  A
word's probability is the sum over all ways to cut it into pieces, which a forward
pass computes; a text's is the product over its words.  The piece probabilities are
fitted by expectation maximisation on a bounded sample of labelled documents; every
word of every text is scored.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sieve.llm.words import slices, split_words
from sieve.llm.workers import tidy

UNDETERMINED = "und"
# Sentencepiece makes no longer pieces unless it is told to.
LONGEST_PIECE = 16
# Words up to this length are scored side by side; longer runs of letters one by one.
SHORT_WORD = 64
# Short words scored at once, which bounds a worker's memory.
WORDS_AT_ONCE = 20_000
# Letters of a long run that are looked up in the vocabulary at once.
RUN_PART = 1 << 16
UNKNOWN = 1e-7
FACTOR = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class LanguageModel:
    """``chances[p, k]`` is the probability of the piece with hash ``pieces[p]`` in language k."""

    languages: list[str]
    pieces: np.ndarray
    chances: np.ndarray


def vocabulary(model_file: str) -> np.ndarray:
    """Sorted hashes of all lower-case pieces of a sentencepiece model."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces = [
        model.id_to_piece(i)
        for i in range(model.get_piece_size())
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
    ]
    pieces = sorted({p for p in pieces if p == p.lower()})
    if max(map(len, pieces)) > LONGEST_PIECE:
        raise ValueError(f"the vocabulary has pieces of more than {LONGEST_PIECE} characters")
    return np.unique([piece_hashes(_letters(p), len(p))[0] for p in pieces])


def _letters(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)


def _hashes_by_length(letters: np.ndarray) -> Iterator[np.ndarray]:
    """For lengths 1, 2, 3 and so on: the hash of the letters that start at each position."""
    out = np.zeros(len(letters), np.uint64)
    for k in range(LONGEST_PIECE):
        out = (out[: max(len(letters) - k, 0)] ^ letters[k:]) * FACTOR
        out ^= out >> np.uint64(29)
        yield out


def piece_hashes(letters: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` letters that start at each position."""
    return next(islice(_hashes_by_length(letters), length - 1, None))


def pieces_found(letters: np.ndarray, pieces: np.ndarray) -> list[np.ndarray]:
    """Per length and position the piece that starts there, else -1."""
    # Few letters start a piece of a given length; the first 20 bits of the hash rule out most others.
    begins, shift = np.zeros(1 << 20, bool), np.uint64(44)
    begins[pieces >> shift] = True
    found = []
    for hashes in _hashes_by_length(letters):
        likely = np.flatnonzero(begins[hashes >> shift])
        at = np.minimum(np.searchsorted(pieces, hashes[likely]), len(pieces) - 1)
        found.append(np.full(len(hashes), -1, np.int32))
        found[-1][likely] = np.where(pieces[at] == hashes[likely], at, -1)
    return found


class Lattice:
    """All pieces found in a list of words, ready for forward and backward passes."""

    def __init__(self, words: list[str], pieces: np.ndarray):
        lengths = np.fromiter((len(w) + 1 for w in words), np.int64, len(words))
        starts = np.cumsum(lengths) - lengths
        self.word = np.argsort(-lengths, kind="stable")  # the words that reach a position come first
        self.start, self.length = starts[self.word], lengths[self.word]
        self.active = np.searchsorted(-self.length, -np.arange(self.length[0] + 1), side="right") if len(words) else []
        self.found = pieces_found(_letters("".join("▁" + w for w in words)), pieces)

    def spans(self, end: int) -> Iterator[tuple[int, int, np.ndarray]]:
        """(length, words, piece of each) of the pieces that end at ``end``."""
        n = self.active[end]
        for size in range(1, min(LONGEST_PIECE, end) + 1):
            yield size, n, self.found[size - 1][self.start[:n] + end - size]


def _chance(chances: np.ndarray, piece: np.ndarray, size: int) -> np.ndarray:
    return np.where((piece >= 0)[:, None], chances[piece], UNKNOWN if size == 1 else 0.0)


def word_scores(words: list[str], model: LanguageModel) -> np.ndarray:
    """log P(word | language), one row per word."""
    short = np.fromiter((len(w) < SHORT_WORD for w in words), bool, len(words))
    out = np.zeros((len(words), len(model.languages)))
    places = np.flatnonzero(short)
    for start in range(0, len(places), WORDS_AT_ONCE):
        part = places[start : start + WORDS_AT_ONCE]
        out[part] = short_word_scores([words[i] for i in part], model)
    for i in np.flatnonzero(~short):
        out[i] = run_score(words[i], model)
    return out


def short_word_scores(words: list[str], model: LanguageModel) -> np.ndarray:
    """log P(word | language) by one forward pass over all words together."""
    out = np.zeros((len(words), len(model.languages)))
    if not words:
        return out
    lattice = Lattice(words, model.pieces)
    recent = np.zeros((LONGEST_PIECE + 1, len(words), len(model.languages)))
    recent[0] = 1.0
    scale = np.zeros(len(words))
    for end in range(1, lattice.length[0] + 1):
        n = lattice.active[end]
        total = np.zeros((n, len(model.languages)))
        for size, _, piece in lattice.spans(end):
            before = recent[(end - size) % (LONGEST_PIECE + 1), :n]
            if size == 1:
                total += before * _chance(model.chances, piece, size)
            elif len(hit := np.flatnonzero(piece >= 0)):
                total[hit] += before[hit] * model.chances[piece[hit]]
        recent[end % (LONGEST_PIECE + 1), :n] = total
        done = slice(lattice.active[end + 1] if end < lattice.length[0] else 0, n)
        out[lattice.word[done]] = np.log(np.maximum(total[done], 1e-300)) + scale[done, None]
        if end % 8 == 0:
            top = total.max(axis=1)
            recent[:, :n] /= top[:, None]
            scale[:n] += np.log(top)
    return out


def run_score(word: str, model: LanguageModel) -> np.ndarray:
    """log P(word | language) of one long run of letters, in flat memory.

    The chance of everything up to a position is passed on along each piece that starts
    there, over the whole run, so no segmentation is left out.
    """
    ring = np.zeros((LONGEST_PIECE + 1, len(model.languages)))
    ring[0], logs = 1.0, np.zeros(len(model.languages))
    text = "▁" + word
    for start in range(0, len(text), RUN_PART):
        found = pieces_found(_letters(text[start : start + RUN_PART + LONGEST_PIECE]), model.pieces)
        count = min(RUN_PART, len(text) - start)
        table = np.full((count, LONGEST_PIECE), -1, np.int32)
        for size, pieces in enumerate(found):
            table[: len(pieces), size] = pieces[:count]
        at, size = np.nonzero(table >= 0)
        bounds = np.searchsorted(at, np.arange(count + 1)).tolist()
        pieces, known = table[at, size], (table[:, 0] >= 0).tolist()
        for i in range(count):
            here = (start + i) % (LONGEST_PIECE + 1)
            now = ring[here].copy()
            ring[here] = 0.0
            if i % 8 == 0:
                logs += np.log(now)
                ring /= now
                now = np.ones_like(now)
            hit = slice(bounds[i], bounds[i + 1])
            ring[(here + 1 + size[hit]) % (LONGEST_PIECE + 1)] += now * model.chances[pieces[hit]]
            if not known[i]:
                ring[(here + 1) % (LONGEST_PIECE + 1)] += now * UNKNOWN
    return logs + np.log(ring[len(text) % (LONGEST_PIECE + 1)])


def fit_language(words: list[str], counts: np.ndarray, pieces: np.ndarray, passes: int = 3) -> np.ndarray:
    """Piece probabilities of one language by expectation maximisation over the counts of short words."""
    short = np.fromiter((len(w) < SHORT_WORD for w in words), bool, len(words))
    words, counts = [w for w in words if len(w) < SHORT_WORD], counts[short]
    chances = np.full((len(pieces), 1), 1.0 / len(pieces))
    part = 20_000
    lattices = [(Lattice(words[i : i + part], pieces), counts[i : i + part]) for i in range(0, len(words), part)]
    for _ in range(passes):
        expected = np.full(len(pieces), 0.01)
        for lattice, weight in lattices:
            n, longest = len(lattice.start), lattice.length[0]
            ahead = np.zeros((longest + 1, n))
            behind = np.zeros((longest + 1, n))
            ahead[0] = 1.0
            behind[lattice.length, np.arange(n)] = 1.0
            steps = [
                (end, size, m, piece, _chance(chances, piece, size)[:, 0])
                for end in range(1, longest + 1)
                for size, m, piece in lattice.spans(end)
            ]
            for end, size, m, _, chance in steps:
                ahead[end, :m] += ahead[end - size, :m] * chance
            for end, size, m, _, chance in reversed(steps):
                behind[end - size, :m] += behind[end, :m] * chance
            whole = np.maximum(behind[0], 1e-300)
            for end, size, m, piece, chance in steps:
                share = ahead[end - size, :m] * chance * behind[end, :m] / whole[:m] * weight[lattice.word[:m]]
                expected += np.bincount(piece[piece >= 0], share[piece >= 0], len(pieces))
        chances = (expected / expected.sum())[:, None]
    return chances[:, 0]


def fit(
    documents: DataFrame,
    vocabulary_file: str,
    learn: Column,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "lang",
    documents_per_language: int = 500,
    words_per_language: int = 30_000,
) -> LanguageModel:
    """Fit the model on at most ``documents_per_language`` labelled rows where ``learn`` holds.

    Of their words the ``words_per_language`` most frequent count, so the fit has the
    same bounded size for any corpus.
    """
    by_hash = Window.partitionBy("label").orderBy("turn", "id")
    labelled = documents.where(learn & F.col(label_column).isNotNull() & F.col(text_column).isNotNull()).select(
        F.col(id_column).alias("id"), F.xxhash64(id_column).alias("turn"), F.col(label_column).alias("label")
    )
    chosen = labelled.withColumn("place", F.row_number().over(by_hash)).where(F.col("place") <= documents_per_language)
    words = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).join(
        F.broadcast(chosen.select("id", "label")), "id"
    ).select("label", F.explode(F.split(F.lower("text"), r"[\x20\x09-\x0D]+")).alias("word")).where("word != ''")
    most = Window.partitionBy("label").orderBy(F.desc("n"), "word")
    counted = words.groupBy("label", "word").agg(F.count("*").alias("n"))
    sample = counted.withColumn("place", F.row_number().over(most)).where(F.col("place") <= words_per_language).toPandas()
    pieces = vocabulary(vocabulary_file)
    languages = sorted(sample["label"].unique())
    fitted = [sample[sample["label"] == x].sort_values(["n", "word"]) for x in languages]
    chances = [fit_language(x["word"].tolist(), x["n"].to_numpy(float), pieces) for x in fitted]
    return LanguageModel(languages, pieces, np.array(chances).T.reshape(len(pieces), len(languages)))


def has_letters(texts: pa.Array) -> pa.Array:
    """Whether each text holds a letter of any script; false for null."""
    return pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False)


def predict(texts: pa.Array, model: LanguageModel) -> tuple[pa.Array, np.ndarray]:
    """Most probable language of each text and its share of the probability over all languages."""
    lettered = has_letters(texts).to_numpy(zero_copy_only=False)
    if not model.languages:
        return pa.array([UNDETERMINED] * len(texts), pa.string()), np.zeros(len(texts))
    words = split_words(pc.utf8_lower(texts), lower=False)
    scores = word_scores(words.vocabulary.to_pylist(), model)
    totals = np.stack(
        [np.bincount(words.rows(), scores[words.codes, k], len(texts)) for k in range(len(model.languages))], axis=1
    )
    best = totals.argmax(axis=1)
    share = 1 / np.exp(totals - totals.max(axis=1, keepdims=True)).sum(axis=1)
    names = np.where(lettered, np.array(model.languages, object)[best], UNDETERMINED)
    return pa.array(names, pa.string()), np.where(lettered, share, 0.0)


def languages_of(documents: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, lang_pred, score) per row; ``und`` with score 0 for a null text or one without letters."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            names, score = predict(batch.column("text"), model)
            yield pa.RecordBatch.from_arrays([batch.column("id"), names, pa.array(score)], ["id", "lang_pred", "score"])

    rows = documents.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(tidy(apply), "id bigint, lang_pred string, score double").withColumnRenamed("id", id_column)


def with_known_language(
    documents: DataFrame, model: LanguageModel, text_column: str = "text", label_column: str = "lang"
) -> DataFrame:
    """The documents without null texts and those without a letter; a missing label becomes the predicted language.

    Labels stay null if the model has learnt no language.
    """

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_column):
            batch = batch.filter(has_letters(batch.column(text_column)))
            if model.languages and batch.num_rows:
                names, _ = predict(batch.column(text_column), model)
                labels = batch.column(label_column)
                at = batch.schema.get_field_index(label_column)
                batch = batch.set_column(at, batch.schema.field(at), pc.coalesce(labels, names.cast(labels.type)))
            yield batch

    return documents.mapInArrow(tidy(apply), documents.schema)


def vocabulary_path(folder: str | None = None) -> str:
    """The piece vocabulary in ``folder`` (default: the environment's TOKENIZER_DIR)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def language_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learnt from two thirds of the labelled ones."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = fit(documents, vocabulary_path(), ~held_out)
    return languages_of(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
