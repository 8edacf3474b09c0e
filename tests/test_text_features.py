from __future__ import annotations

import math
import random
import re

from pyspark.sql import functions as F

from sieve.operators.similarity import near_duplicate_pairs
from sieve.operators.text_models import bucket_of_tokens, featurizer, tokens_of
from sieve.plans import text


def test_tokenizer_edge_cases(spark):
    rows = [("1", "A  b\nC, d "), ("2", ""), ("3", "  "), ("4", " a"), ("5", None), ("6", "x y​z"), ("7", "É\tb\x0bc\x0cd\re")]
    df = spark.createDataFrame(rows, "comment_id string, comment_text string")
    got = {r.comment_id: r.tokens for r in tokens_of(df).collect()}
    assert got["1"] == ["a", "", "b", "c,", "d"]
    assert got["2"] == [""]
    assert got["3"] == []
    assert got["4"] == ["", "a"]
    assert got["5"] == [""]
    # Non-breaking and zero-width spaces do not split.
    assert got["6"] == ["x y​z"]
    assert got["7"] == ["é", "b", "c", "d", "e"]


def test_hash_buckets_match_murmur3_seed_42(spark):
    df = spark.createDataFrame([("",), ("a",), ("the",), ("that",), ("été",)], "token string")
    got = {r.token: r.bucket for r in bucket_of_tokens(df, "token").collect()}
    assert got == {"": 249180, "a": 107107, "the": 95889, "that": 48448, "été": 207973}


def test_idf_of_a_small_corpus(spark):
    docs = spark.createDataFrame([("a b a",), ("a",), ("a c",)], "comment_text string")
    model = featurizer().fit(docs)
    idf = model.stages[-1].idf.toArray()
    buckets = {
        r.token: r.bucket
        for r in bucket_of_tokens(spark.createDataFrame([("a",), ("b",), ("q",)], "token string"), "token").collect()
    }
    assert math.isclose(idf[buckets["a"]], 0.0, abs_tol=1e-12)
    assert math.isclose(idf[buckets["b"]], math.log(2), rel_tol=1e-12)
    assert math.isclose(idf[buckets["q"]], math.log(4), rel_tol=1e-12)


def test_hashing_tf_counts_sum_to_token_count(spark, sf001):
    tf = text.hashing_tf(spark, sf001).groupBy("comment_id").agg(F.sum("tf").alias("s"))
    counts = text.tokenize(spark, sf001).select("comment_id", F.size("tokens").alias("n"))
    bad = tf.join(counts, "comment_id").where(F.col("s") != F.col("n")).count()
    assert bad == 0


def test_idf_fit_matches_mllib(spark, sf0001):
    from sieve.operators.cleaning import fill_null_text

    ours = {r.bucket: (r.doc_freq, r.idf) for r in text.idf_fit(spark, sf0001).collect()}
    train = fill_null_text(text.comments_train(spark, sf0001), ["comment_text"])
    model = featurizer().fit(train).stages[-1]
    doc_freq = list(model.docFreq)
    weights = model.idf.toArray()
    for bucket, (df_count, idf) in ours.items():
        assert doc_freq[bucket] == df_count
        assert math.isclose(weights[bucket], idf, rel_tol=1e-12)
    assert sum(1 for d in doc_freq if d > 0) == len(ours)


def _brute_pairs(docs: dict[str, set[str]], threshold: float) -> dict[tuple[str, str], float]:
    out = {}
    ids = sorted(docs)
    for i, a in enumerate(ids):
        for b in ids[i + 1 :]:
            j = len(docs[a] & docs[b]) / len(docs[a] | docs[b])
            if j >= threshold:
                out[(a, b)] = j
    return out


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(3)
    vocab = [f"w{i}" for i in range(400)]
    docs = {}
    for i in range(120):
        docs[f"d{i:03d}"] = set(rng.sample(vocab, rng.randint(5, 40)))
    base = sorted(docs)
    for i in range(40):
        src = docs[base[i]]
        near = set(src)
        if i % 3 == 0 and len(near) > 10:
            near.discard(sorted(near)[0])
        if i % 3 == 1:
            near.add(f"extra{i}")
        docs[f"n{i:03d}"] = near
    # Exact copies of one set, several times.
    for i in range(4):
        docs[f"c{i}"] = set(docs[base[50]])
    df = spark.createDataFrame([(k, sorted(v)) for k, v in docs.items()], "id string, terms array<string>")
    got = {(r.id_a, r.id_b): r.similarity for r in near_duplicate_pairs(df, "id", "terms", 0.8).collect()}
    want = _brute_pairs(docs, 0.8)
    assert set(got) <= set(want)
    assert len(set(want) - set(got)) <= 0.1 * len(want)
    assert all(math.isclose(got[k], want[k], rel_tol=1e-12) for k in got)
    assert len(want) > 40


def test_text_anomaly_categories(spark, scratch):
    # Comment texts made up for the test.
    rows = [("a", None), ("b", ""), ("c", " \t\n"), ("d", "NA"), ("e", "N/A"), ("f", "x" * 5001), ("g", "fine"), ("h", " NA")]
    df = spark.createDataFrame(rows, "comment_id string, comment_text string")
    got = {r.category: r.n for r in text._anomaly_counts(df, "t").collect()}
    assert got == {"null": 1, "empty": 1, "blank": 1, "marker": 2, "long": 1}


def test_normalised_overlap_ignores_case_and_outer_space(spark):
    df = spark.createDataFrame([(" Hello World\n",), ("hello world",), ("\t",)], "comment_text string")
    got = [r.n for r in df.select(text.normalized_text().alias("n")).collect()]
    assert got == ["hello world", "hello world", ""]
    assert re.fullmatch(text.WHITESPACE_CLASS.replace("\\\\", "\\") + "+", " \t") is not None


def test_pairs_of_a_hot_group_are_complete(spark, monkeypatch):
    from sieve.operators import similarity

    monkeypatch.setattr(similarity, "GROUP_PART", 7)
    members = spark.createDataFrame([(1, i) for i in range(40)] + [(2, 50), (2, 51), (3, 60)], "g int, id int")
    found = [tuple(r) for r in similarity.pairs_within(members, "g").collect()]
    assert sorted(found) == [(a, b) for a in range(40) for b in range(a + 1, 40)] + [(50, 51)]
