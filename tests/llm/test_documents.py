"""Operators on documents against brute force, over small rows with everything odd in them."""

from __future__ import annotations

import collections
import hashlib
import math
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from sieve.llm import exact_dedup, language_id, language_model, license_scan, lookups, mixing, near_dedup, packing

SCHEMA = "doc_id bigint, text string, lang string, source string, digest string, copies int"
SPACE = "[\x20\x09-\x0d]+"
FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def made_up_texts() -> list[str | None]:
    """Invented word salad: copies, near copies, a shared passage, empty, blank, null and long texts."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)] + ["Été,", "naïve", "Straße.", "I'll", "x1y2", "中文"]
    salad = lambda n: [rng.choice(words) for _ in range(n)]
    base, passage = salad(120), salad(40)
    texts = [" ".join(base), "  ".join(base), "\n".join(base).upper(), None, "", " \t\n", None, "word", "Word"]
    for k in range(30):
        changed = list(base)
        for at in rng.sample(range(120), k % 6):
            changed[at] = f"new{k}-{at}"
        texts.append(" ".join(changed))
    texts += [" ".join(salad(60) + passage) for _ in range(20)]
    return [*texts, " ".join(salad(9000)), "a" * 5000, "é" * 300]


@pytest.fixture(scope="module")
def documents(spark):
    # The columns digest and copies have names that operators use themselves.
    rows = [(i * 7 % 101, t, None if i % 9 == 0 else "xx", None if i % 5 == 0 else f"s{i % 4}", "d", i) for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture()
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def texts_of(documents) -> dict[int, str]:
    return {r.doc_id: r.text or "" for r in documents.select("doc_id", "text").collect()}


def words_of(text: str) -> list[str]:
    return [w for w in re.split(SPACE, text.translate(FOLD)) if w]


def test_exact_copies(documents, nothing):
    groups = collections.defaultdict(list)
    for doc, text in texts_of(documents).items():
        groups[re.sub(SPACE, " ", text)].append(doc)
    expected = {
        (doc, min(docs), len(docs), doc == min(docs), hashlib.sha256(text.encode()).hexdigest()) for text, docs in groups.items() for doc in docs
    }
    assert set(map(tuple, exact_dedup.exact_copies(documents).collect())) == expected
    kept = exact_dedup.distinct_documents(documents)
    assert kept.columns == documents.columns
    assert {r.doc_id for r in kept.collect()} == {min(docs) for docs in groups.values()}
    # Repeated rows and rows without id: one row of each text stays.
    twice = documents.unionByName(documents).unionByName(documents.withColumn("doc_id", F.lit(None).cast("bigint")))
    assert sorted(r.doc_id for r in exact_dedup.distinct_documents(twice).collect()) == sorted(min(d) for d in groups.values())
    assert exact_dedup.exact_copies(nothing).count() == 0 == exact_dedup.distinct_documents(nothing).count()


def test_exact_copies_shuffle_few_texts_without_a_copy(spark, monkeypatch):
    """Also rows without id or text and ids that occur twice keep their copies."""
    rows = [(i, f"text {i}") for i in range(300)] + [(300, "text  7"), (None, "text 8"), (None, "alone"), (301, None), (302, ""), (9, "other")]
    kept, split = [], exact_dedup.split_by_key
    monkeypatch.setattr(exact_dedup, "split_by_key", lambda *a: kept.append(split(*a)) or kept[-1])
    found = exact_dedup.exact_copies(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert kept[0][0].count() < 12
    groups = {7: (7, 2), 300: (7, 2), 8: (8, 2), 301: (301, 2), 302: (301, 2)}
    expected = [(i, *((8, 2) if text == "text 8" else groups.get(i, (i, 1)))) for i, text in rows]
    assert collections.Counter(tuple(r)[:3] for r in found) == collections.Counter(expected)


def test_distinct_documents_may_hold_maps(spark):
    rows = spark.createDataFrame([(2, "a", {"k": 1}), (1, "a", {"k": 2}), (3, "b", None)], "doc_id int, text string, tags map<string, int>")
    assert sorted((r.doc_id, r.tags) for r in exact_dedup.distinct_documents(rows).collect()) == [(1, {"k": 2}), (3, None)]


def test_texts_that_extend_others_are_found(spark):
    # Made-up texts at the threshold: each is the start of another one a quarter longer.
    rng = random.Random(12)
    rows = []
    for i in range(300):
        words = [f"w{rng.randrange(10**6)}" for _ in range(129)]
        if i % 3 == 0:  # or short, and different in the last word
            rows += [(2 * i, " ".join(words[:17])), (2 * i + 1, " ".join([*words[:16], "other"]))]
            continue
        rows += [(2 * i, " ".join(words[:104])), (2 * i + 1, " ".join(words))]
    found = near_dedup.near_duplicate_groups(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i - i % 2 for i in range(600)}
    assert near_dedup.values_listed(1.0) == 1 < near_dedup.values_listed(0.85) < near_dedup.values_listed(0.8)


@pytest.mark.parametrize("width, percent, part", [(3, 85, 512), (5, 80, 512), (1, 100, 512), (3, 85, 2), (5, 80, 3)])
def test_near_duplicate_groups(documents, nothing, monkeypatch, width, percent, part):
    monkeypatch.setattr(near_dedup, "LIST_PART", part)
    sets = {}
    for doc, text in texts_of(documents).items():
        words = words_of(text)
        sets[doc] = {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))} if words else set()
    root = {doc: doc for doc in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {doc: low if r == high else r for doc, r in root.items()}
    found = near_dedup.near_duplicate_groups(documents, width=width, threshold_percent=percent).collect()
    assert {tuple(r) for r in found} == {(doc, len(sets[doc]), root[doc], doc == root[doc]) for doc in sets}
    assert near_dedup.near_duplicate_groups(nothing).count() == 0


def test_comparisons_grow_with_a_shared_passage_in_proportion(spark, monkeypatch):
    # Made-up texts: near copies of one, and others that share two thirds of it but are no near copies.
    monkeypatch.setattr(near_dedup, "LIST_PART", 8)
    compared = []
    candidates = near_dedup.candidate_links
    monkeypatch.setattr(near_dedup, "candidate_links", lambda blocks, *rest: compared.append(blocks.count()) or candidates(blocks, *rest))
    rng = random.Random(3)
    passage = [f"p{i}" for i in range(120)]
    counts = []
    for n in (60, 240):
        rows = []
        for i in range(n):
            own = [f"w{rng.randrange(10**9)}" for _ in range(4 if i % 2 else 40)]
            rows.append((i, " ".join((passage if i % 2 else passage[:80]) + own)))
        compared.clear()
        found = near_dedup.near_duplicate_groups(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
        assert {r.doc_id: r.component_id for r in found} == {i: 1 if i % 2 else i for i in range(n)}
        counts.append(sum(compared))
    assert counts[1] < 6 * counts[0]


def test_long_lists_meet_in_blocks(spark):
    from sieve.llm.blocks import dealt_into_blocks

    members = spark.range(50).select("id", F.lit(1).alias("group_key"))
    blocks = dealt_into_blocks(members, spark.createDataFrame([(1, 50)], "group_key int, members int"), "id", part=8)
    met = collections.Counter()
    for rows in blocks.groupBy("left_part", "right_part").agg(F.collect_list(F.struct("id", "part"))).collect():
        for a, pa in rows[2]:
            for b, pb in rows[2]:
                met[a, b] += a < b and (rows[0] == rows[1] or pa != pb)
    assert all(met[a, b] == 1 for a in range(50) for b in range(a + 1, 50))


def block_of(sketches: list[np.ndarray], sizes: list[int]) -> pa.Table:
    """A block whose members all ask and are in no group yet."""
    ids = list(range(len(sketches)))
    return pa.table({
        "id": ids, "n_shingles": sizes, "sketch": [np.sort(s).astype(np.uint32).tobytes() for s in sketches],
        "asks": [True] * len(ids), "component": ids,
    })


def test_long_texts_are_sampled_only_if_they_share_enough(monkeypatch):
    """Half a sketch in common rules a near copy out, so only the near copies' samples are compared."""
    draw = np.random.default_rng(5)
    values = draw.choice(1 << 32, 40 * near_dedup.SKETCH, replace=False).reshape(40, -1)
    values[:, :512] = values[0, :512]
    values[:6, :1000] = values[0, :1000]
    compared, sampled = [], near_dedup.sampled_similarity
    monkeypatch.setattr(near_dedup, "sampled_similarity", lambda a, b: compared.append(1) or sampled(a, b))
    a, b = near_dedup.block_links(block_of(list(values), [3000] * 40), 0.8)
    assert len(compared) == 6 * 5 // 2
    assert len(a) == 5 and {*a, *b} == set(range(6))


def test_block_links_connect_what_single_comparisons_connect():
    """Values that most, few or no other members hold all count, and so does one that a sketch holds twice."""
    draw = np.random.default_rng(7)
    passage, sketches = draw.integers(0, 1 << 32, 60), []
    for group in range(30):
        text = np.concatenate((passage, draw.integers(0, 1 << 32, 60 + group)))
        sketches += [np.concatenate((text[k:], draw.integers(0, 1 << 32, k))) for k in (0, 4, 9, 14)]
    sketches[5][1] = sketches[5][0]
    a, b = near_dedup.block_links(block_of(sketches, [len(s) for s in sketches]), 0.8)
    root = {i: i for i in range(len(sketches))}
    linked = {i: i for i in root}
    for i in root:
        for k in range(i):
            if len({*sketches[i]} & {*sketches[k]}) >= 0.8 * len({*sketches[i]} | {*sketches[k]}):
                root = {n: root[k] if r == root[i] else r for n, r in root.items()}
    for i, k in zip(a.tolist(), b.tolist()):
        linked = {n: linked[k] if r == linked[i] else r for n, r in linked.items()}
    groups = lambda of: {frozenset(n for n in of if of[n] == r) for r in of.values()}
    assert groups(linked) == groups(root) and len(groups(root)) < len(sketches)


def test_mix_meets_targets(documents, nothing):
    rows = mixing.mixed_sources(documents).collect()
    sizes = {doc: len(words_of(text)) for doc, text in texts_of(documents).items()}
    assert {r.doc_id: r["size"] for r in rows} == sizes
    by_source = collections.defaultdict(list)
    for r in rows:
        by_source[r.source].append(r)
        assert r.taken == r["size"] * r.copies and 0 <= r.copies <= 2
    assert sum(rs[0].target for rs in by_source.values()) == pytest.approx(1.5 * sum(sizes.values()))
    for rs in by_source.values():
        assert rs[0].source_size == sum(r["size"] for r in rs) and rs[0].target <= 2 * rs[0].source_size
        # At worst one document's share is left over.
        assert abs(sum(r.taken for r in rs) - rs[0].target) <= max(r["size"] for r in rs) / 2 + 1
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mixed_sources(documents.repartition(7)).collect()))
    assert mixing.mixed_sources(nothing).count() == 0 == mixing.mixed_documents(nothing).count()
    mixed = mixing.mixed_documents(documents)
    assert mixed.columns == documents.columns and mixed.count() == sum(r.copies for r in rows)


def test_packed_tokens_are_the_tokenizers_own(documents, nothing):
    tokenizer = Tokenizer.from_file(packing.tokenizer_path())
    rows = packing.packed_sequences(documents, packing.tokenizer_path()).collect()
    pieces = {(r.doc_id, r.start): r.tokens for r in rows}
    total = 0
    for doc, text in texts_of(documents).items():
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        total += len(ids)
        for start in range(0, len(ids), packing.SEQUENCE):
            expected = b"".join(i.to_bytes(4, "little") for i in ids[start : start + packing.SEQUENCE])
            assert pieces.pop((doc, start)) == expected
    assert not pieces
    sequences = collections.defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        ends = [0]
        for offset, length in sorted(places):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= packing.SEQUENCE
    assert len(sequences) <= -(-total // packing.SEQUENCE) + 2
    assert packing.packed_sequences(nothing, packing.tokenizer_path()).count() == 0


def test_special_tokens_and_odd_marks_tokenize_as_a_whole(spark):
    tokenizer = packing.WordTokenizer(packing.tokenizer_path())
    import pyarrow as pa

    texts = ["a<|endoftext|>b É<x>, é…, e\u0301t\u00a0u, don't (ÉTÉ). \x1f!?", "it's 1,234.5 ΑΣ' ⁂", "İ? Aİ. İé! aİ... İ"]
    ids, ends = tokenizer.encode(pa.array(texts))
    whole = [i for t in texts for i in [*tokenizer.tokenizer.encode(t, add_special_tokens=False).ids, 1]]
    assert ids.tolist() == whole and ends[-1] == len(whole)


def test_model_scores_equal_the_formula(documents, nothing):
    texts = texts_of(documents)
    tokens = {doc: [*words_of(text), None] for doc, text in texts.items()}
    held_out = {doc for doc in texts if zlib.crc32(str(doc).encode()) % 5 == 1}
    train = [t for doc, t in tokens.items() if doc not in held_out]
    triples = collections.Counter(x for t in train for x in zip(["<s>", "<s>", *t[:-2]], ["<s>", *t[:-1]], t))
    pairs = collections.Counter((b, c) for _, b, c in triples)
    count, follows = collections.Counter(w for t in train for w in t), collections.Counter(b for _, b in pairs)
    of_counts = lambda counts: [sum(n == k for n in counts.values()) for k in range(1, 5)]
    top, high, low = (language_model.discounts(of_counts(counts)) for counts in (triples, pairs, follows))
    after = collections.defaultdict(list)
    for (a, b, _), n in triples.items():
        after[a, b].append(n)

    def chance(a, b):
        spare = sum(low[min(n, 3)] for n in follows.values()) / len(pairs)
        lower = max(follows[b] - low[min(follows[b], 3)], 0) / len(pairs) + spare / (len(count) + 1)
        seen = [n for (x, _), n in pairs.items() if x == a]
        if not seen:
            return lower
        return (max(pairs[a, b] - high[min(pairs[a, b], 3)], 0) + sum(high[min(n, 3)] for n in seen) * lower) / sum(seen)

    def chance_after_two(a, b, c):
        seen, n = after.get((a, b)), triples[a, b, c]
        if not seen:
            return chance(b, c)
        return (max(n - top[min(n, 3)], 0) + sum(top[min(n, 3)] for n in seen) * chance(b, c)) / sum(seen)

    first_two = max(after, key=lambda two: len(after[two]))
    for two in (first_two, ("never", "w1")):
        assert sum(chance_after_two(*two, w) for w in count) + chance_after_two(*two, "never") == pytest.approx(1)
    model = language_model.train(documents.where(language_model.fold("doc_id", 5) != 1))
    for r in language_model.scored_texts(documents, model).collect():
        mine = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known) == (len(mine), sum(count[w] > 0 for w in mine))
        if len(mine) < 200:
            assert r.score == pytest.approx(sum(math.log10(chance_after_two(*x)) for x in zip(["<s>", "<s>", *mine[:-2]], ["<s>", *mine[:-1]], mine)))
    empty = language_model.train(nothing)
    assert empty.tokens == 0 and language_model.scored_texts(documents, empty).where("score = 0").count() == len(texts)


def test_word_chance_is_the_sum_over_all_segmentations(monkeypatch):
    import numpy as np

    pieces = language_id.vocabulary(language_id.vocabulary_path())
    chances = np.random.default_rng(1).random((len(pieces), 1)) * 1e-3
    model = language_id.LanguageModel(["xx"], pieces, chances)

    def piece(text):
        code = language_id.piece_hashes(np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64), len(text))[0]
        at = min(np.searchsorted(pieces, code), len(pieces) - 1)
        return chances[at, 0] if pieces[at] == code else language_id.UNKNOWN if len(text) == 1 else 0.0

    def whole(text):
        return sum(piece(text[:n]) * whole(text[n:]) for n in range(1, min(len(text), language_id.LONGEST_PIECE) + 1)) if text else 1.0

    words = ["the", "a", "station", "évident", "中abc"]
    assert language_id.word_scores(words, model)[:, 0].tolist() == pytest.approx([math.log(whole("▁" + w)) for w in words])

    def whole_run(text):
        logs = [0.0]
        for end in range(1, len(text) + 1):
            ways = [(logs[end - n], piece(text[end - n : end])) for n in range(1, min(end, language_id.LONGEST_PIECE) + 1)]
            top = max(log for log, _ in ways)
            logs.append(top + math.log(sum(math.exp(log - top) * chance for log, chance in ways)))
        return logs[-1]

    # Letters without spaces, with the vocabulary's longest pieces in them, read in parts.
    monkeypatch.setattr(language_id, "RUN_PART", 50)
    runs = ["administration" * 20, "中文字符" * 40 + "straightforwardinterpretation", "a" * 63, "b" * 64]
    assert language_id.word_scores(runs, model)[:, 0].tolist() == pytest.approx([whole_run("▁" + w) for w in runs])


def test_language_of_held_out_texts(spark, nothing):
    common = {"en": "the of and to in is that it was for with as his on be at by", "de": "der die und in den von zu das mit sich des auf ist im dem nicht"}
    rng = random.Random(3)
    rows = [(i, " ".join(rng.choices(common[lang].split(), k=30)), lang) for i in range(60) for lang in [("en", "de")[i % 2]]]
    rows += [(100, None, "en"), (101, "", None), (102, "12 34!", "de"), (103, "the " * 40_000, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    model = language_id.fit(docs, language_id.vocabulary_path(), F.col("doc_id") % 3 != 1)
    found = {r.doc_id: r for r in language_id.languages_of(docs, model).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang in rows[:60])
    assert [found[i].lang_pred for i in (100, 101, 102, 103)] == ["und", "und", "und", "en"]
    assert all(0 <= r.score <= 1 for r in found.values())
    assert language_id.with_known_language(docs, model).count() == 61
    untaught = language_id.fit(nothing, language_id.vocabulary_path(), F.lit(True))
    assert {r.lang_pred for r in language_id.languages_of(docs, untaught).collect()} == {"und"}


def test_unlabelled_documents_stay_and_get_a_language(spark):
    rows = [(1, "the cat and the dog", "en"), (2, "der Hund und die Katze", "de"), (3, "the dog and the cat", None), (4, "12!", None), (5, None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    kept = corpus_pipeline.known_language(spark, docs, "")
    assert {(r.doc_id, r.lang) for r in kept.collect()} == {(1, "en"), (2, "de"), (3, "en")}
    raw = docs.withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.known_language(spark, raw, "")
    assert {(r.doc_id, r.lang) for r in kept.collect()} == {(1, None), (2, None), (3, None)}


def test_licence_notices(spark, nothing):
    # Made-up documents around real licence notices.
    long_notice = next(text for name, text in license_scan.NOTICES if name == "MIT" and len(text) > 200)
    rows = [
        (1, "Some words.\nReleased under the\n  MIT license\nand more."),
        (2, "intro " * 50 + long_notice.replace("free of charge, ", "").replace(" ", "\n") + " outro" * 50),
        (3, "This work is licensed under the GNU General Public License, version 2. Licensed under CC BY-SA 4.0."),
        (4, "The license of the driver was released under the bridge."),
        (5, None),
        (6, ""),
        (7, "MIT"),
    ]
    found = license_scan.license_notices(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {(r.doc_id, r.license) for r in found} == {(1, "MIT"), (2, "MIT"), (3, "GPL-2.0-only"), (3, "CC-BY-SA-4.0")}
    assert next(r for r in found if r.doc_id == 1).passage == "released under the mit license"
    assert license_scan.license_notices(nothing).count() == 0


def test_licences_of_one_family_keep_their_names(spark):
    # Made-up declarations in the usual wording of each licence.
    gnu = "This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} General Public License as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    cc = "This work is licensed under a Creative Commons Attribution{} 4.0 International License."
    declared = [
        ("GPL-2.0-or-later", gnu.format("program", "", "2")),
        ("GPL-3.0-or-later", gnu.format("program", "", "3")),
        ("LGPL-2.1-or-later", gnu.format("library", "Lesser", "2.1")),
        ("AGPL-3.0-or-later", gnu.format("program", "Affero", "3")),
        ("GPL-2.0-or-later", "This work is licensed under the GNU General Public License, version 2 or later."),
        ("CC-BY-4.0", cc.format("")),
        ("CC-BY-NC-4.0", cc.format("-NonCommercial")),
        ("CC-BY-SA-4.0", cc.format("-ShareAlike")),
        ("CC-BY-NC-ND-4.0", cc.format("-NonCommercial-NoDerivatives")),
        (None, "This work is licensed under the GNU General Public License, version 7."),
    ]
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(declared)], "doc_id bigint, text string")
    found = [(r.doc_id, r.license) for r in license_scan.license_notices(docs).collect()]
    assert sorted(found) == [(i, name) for i, (name, _) in enumerate(declared) if name]


def test_whole_licence_texts(spark):
    texts = license_scan.whole_texts()
    # Each text without its first words and some of its last ones, between made-up words.
    rows = [(i, " ".join(["start", *text.split()[3:-5], "end"])) for i, (_, text) in enumerate(texts)]
    affero = dict(texts)["GPL-3.0-only"].replace("GNU General", "GNU Affero General").split("END OF TERMS")[0]
    docs = spark.createDataFrame([*rows, (-1, affero)], "doc_id bigint, text string")
    found = [(r.doc_id, r.license) for r in license_scan.license_notices(docs).where("n_words > 60").collect()]
    assert sorted(found) == [(i, name) for i, (name, _) in enumerate(texts)]


def test_tokenizer_folder_comes_from_the_environment():
    assert packing.tokenizer_path("/x") == "/x/word_bpe_49k.json"
    assert packing.tokenizer_path().startswith(os.environ["TOKENIZER_DIR"])


def test_rows_split_by_key_lose_none_and_leave_few_to_join(spark):
    rows = spark.range(2000).selectExpr("if(id = 7, null, id) as id", "'x' as _text")
    wanted = spark.createDataFrame([(3,), (None,), (1999,), (5000,)], "key bigint")
    maybe, others = (sorted(str(r.id) for r in part.collect()) for part in lookups.split_by_key(rows, F.col("id"), wanted))
    assert {"3", "None", "1999"} <= set(maybe) and len(maybe) < 20
    assert sorted(maybe + others) == sorted(str(r.id) for r in rows.collect())
    assert lookups.split_by_key(rows, F.col("id"), wanted.limit(0))[1].count() == 2000


def test_tables_that_grow_with_the_documents_are_not_broadcast(documents):
    plan = near_dedup.near_duplicate_groups(documents)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
