"""Byte-level BPE and token alignment against the tokenizers' own libraries and brute force."""

from __future__ import annotations

import collections
import random
import struct

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from sieve.llm import byte_pairs, token_alignment
from sieve.llm.chunks import ChunkLists, flattened, split_chunks
from sieve.llm.words import split_words

# The columns id, row, tokens and links have names that operators use themselves.
SCHEMA = "doc_id bigint, text string, id int, row string, tokens string, links string"


def made_up_texts() -> list[str | None]:
    """Invented strings with every kind of white space, script and special name in them."""
    rng = random.Random(3)
    parts = [*"aaabcd  \n\t'é中-=_\xa0 　\x85\x1c\x00.,19AT", "  ", "'re", "ing", " the", "—", "”", "😀", "İ", "ﬁ"]
    parts += ["<s>", "<|endoftext|>", "<0x41>", "<unk>"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(80))) for _ in range(400)]
    return [None, "", " ", "  ", "a ", "\n", None, "word", "word", "one▁two", "a" * 3000, "-" * 700, "ab " * 2000, *texts]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i // 2, text, i, "r", "t", "l") for i, text in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def test_chunks_join_to_their_texts():
    texts = made_up_texts()
    chunks = split_chunks(pa.array(["skipped", *texts]).slice(1))
    joined = ["".join(chunks.vocabulary.take(pa.array(chunks.codes[a:b])).to_pylist()) for a, b in zip(chunks.offsets, chunks.offsets[1:])]
    assert joined == [text or "" for text in texts]


def test_byte_pairs_match_tiktoken_and_decode_to_the_text(documents):
    path = byte_pairs.ranks_path()
    judge = tiktoken.Encoding("judge", pat_str=byte_pairs.PATTERN, mergeable_ranks=byte_pairs.read_ranks(path), special_tokens={})
    rows = byte_pairs.decoded_documents(byte_pairs.encoded_documents(documents, path), path).collect()
    found = collections.Counter((r.doc_id, r.n_tokens, bytes(r.tokens), bytes(r.decoded)) for r in rows)
    expected = collections.Counter()
    for r in documents.collect():
        ids = judge.encode_ordinary(r.text or "")
        expected[r.doc_id, len(ids), struct.pack(f"<{len(ids)}I", *ids), (r.text or "").encode()] += 1
    assert found == expected


def test_long_runs_match_merging_by_definition():
    codec = byte_pairs.BytePairCodec(byte_pairs.read_ranks(byte_pairs.ranks_path()))
    rng = random.Random(9)
    for letters in ("ab", "the", "=-", "aeinrst"):
        for size in (2, 17, 400):
            piece = "".join(rng.choice(letters) for _ in range(size)).encode()
            if piece not in codec.ranks:
                assert [codec.tokens[i] for i in codec.encode_piece(piece)] == byte_pairs.merged(piece, codec.ranks)


def test_vocabulary_without_all_bytes_is_refused():
    with pytest.raises(ValueError):
        byte_pairs.BytePairCodec({b"a": 0, b"b": 1})


def spans(tokens: list[bytes]) -> list[tuple[int, int]]:
    ends = np.cumsum([len(t) for t in tokens]).tolist()
    return list(zip([0, *ends], ends))


def aligned_by_hand(text, a_tokenizer, b_tokenizer):
    """Token counts, groups and links of a text, by comparing all neighbouring spans."""
    nothing = (0, 0, 0, 0, "", collections.Counter())
    if not text:
        return nothing
    alphabet = token_alignment.byte_level_alphabet()
    a, b = a_tokenizer.encode(" " + text, add_special_tokens=False).ids, b_tokenizer.encode(text)
    a_bytes = [bytes(alphabet[c] for c in a_tokenizer.id_to_token(i)) for i in a]
    names = [b_tokenizer.id_to_piece(i) for i in b]
    b_bytes = [bytes([int(n[3:5], 16)]) if b_tokenizer.is_byte(i) else n.replace("▁", " ").encode() for i, n in zip(b, names)]
    if not b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode():
        return nothing
    a_spans, b_spans = spans(a_bytes), spans(b_bytes)
    cuts = sorted({e for _, e in a_spans} & {e for _, e in b_spans})
    side = lambda ids, where, low, high: ",".join(str(i) for i, (s, e) in zip(ids, where) if low <= s and e <= high)
    groups = [f"{side(a, a_spans, low, high)}|{side(b, b_spans, low, high)}" for low, high in zip([0, *cuts], cuts)]
    links = collections.Counter(
        (i, j) for i, (s, e) in zip(a, a_spans) for j, (t, f) in zip(b, b_spans) if s < f and t < e
    )
    return len(a), len(b), len(groups), sum(links.values()), ";".join(groups), links


def test_alignment_matches_brute_force(documents):
    a_file, b_file = token_alignment.tokenizer_paths()
    a_tokenizer, b_tokenizer = Tokenizer.from_file(a_file), SentencePieceProcessor(model_file=b_file)
    a_tokenizer.encode_special_tokens = True
    short = documents.where("text is null or length(text) < 500")
    aligned = token_alignment.aligned_documents(short, a_file, b_file)
    expected = [(r.doc_id, *aligned_by_hand(r.text, a_tokenizer, b_tokenizer)) for r in short.collect()]
    found = [(*r[:6], {(link.a, link.b): link.times for link in r.links}) for r in aligned.collect()]
    order = lambda row: (row[0], row[5])
    assert sorted(found, key=order) == sorted(expected, key=order)

    held = collections.Counter(pair for row in expected for pair in row[6])
    highest = collections.Counter()
    for (a, _), n in held.items():
        highest[a] = max(highest[a], n)
    sums = sorted(
        (row[0], row[4], sum(n for p, n in row[6].items() if held[p] == highest[p[0]]), sum(n * held[p] for p, n in row[6].items()))
        for row in expected
    )
    for frequent in (3, 1 << 18):  # few pairs broadcast and the others shuffled; all broadcast
        counted = token_alignment.with_pair_counts(aligned, frequent).select("doc_id", "n_links", "n_best", "count_sum")
        assert sorted(map(tuple, counted.collect())) == sums


def test_nothing_comes_of_nothing(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    path = byte_pairs.ranks_path()
    assert byte_pairs.decoded_documents(byte_pairs.encoded_documents(nothing, path), path).count() == 0
    aligned = token_alignment.aligned_documents(nothing, *token_alignment.tokenizer_paths())
    assert token_alignment.with_pair_counts(aligned).count() == 0


def test_neighbouring_tokens_stay_apart_exactly_if_merging_leaves_them():
    ranks = byte_pairs.read_ranks(byte_pairs.ranks_path())
    codec, rng = byte_pairs.BytePairCodec(ranks), random.Random(4)
    pairs = [(rng.randrange(n), rng.randrange(n)) for n in (300, 2000, len(ranks)) for _ in range(2000)]
    for left, right in pairs:
        tokens = [codec.tokens[left], codec.tokens[right]]
        assert codec.stay_apart(left, right) == (byte_pairs.merged(b"".join(tokens), ranks) == tokens)


def test_a_full_store_of_chunks_keeps_those_met_again():
    computed = []
    lists = ChunkLists(lambda names: computed.extend(names) or flattened([len(n)] * len(n) for n in names), most=3)
    for text in ("a bb ccc dddd", "bb eeeee", "bb a", "a bb eeeee ccc"):
        words = split_words(pa.array([text]))
        flat, ends = lists.laid_out(lists.rows_of(words))
        assert flat.tolist() == [len(w) for w in text.split() for _ in w] and ends[-1] == len(flat)
    assert computed.count("bb") == 1
