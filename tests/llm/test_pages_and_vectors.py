"""Operators on URLs, archived responses and embeddings, and the component search they share."""

from __future__ import annotations

import gzip
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from sieve.llm import embedding_dedup, url_filter, warc
from sieve.llm.components import connected_components


def test_components_of_chains_stars_and_odd_links(spark):
    chain = [(i, i + 1) for i in range(10, 60)]
    star = [(100, i) for i in range(101, 140)]
    links = [*chain, *star, (5, 5), (None, 7), (60, 100), (8, 9), (9, 8)]
    random.Random(1).shuffle(links)
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {**{i: 10 for i in range(10, 61)}, **{i: 10 for i in range(100, 140)}, 8: 8, 9: 8}
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def test_nearest_lattice_point_beats_all_its_neighbours():
    rng = np.random.default_rng(2)
    points = rng.normal(size=(300, 8)) * 2
    found = embedding_dedup.nearest_e8(points) / 2
    whole = found % 1 == 0
    assert (whole.all(axis=1) | (~whole).all(axis=1)).all() and (found.sum(axis=1) % 2 == 0).all()
    # The shortest lattice vectors: two entries of 1, or all of 1/2 with an even number of minus signs.
    eye = np.eye(8)
    steps = [s * eye[i] + t * eye[j] for i in range(8) for j in range(i) for s in (1, -1) for t in (1, -1)]
    steps += [x for k in range(256) if (x := np.array([(k >> i & 1) - 0.5 for i in range(8)])).sum() % 2 == 0]
    distance = ((points - found) ** 2).sum(axis=1)
    assert len(steps) == 240 and all((((points - found - s) ** 2).sum(axis=1) >= distance - 1e-9).all() for s in steps)


def test_similar_embeddings(spark):
    rng = np.random.default_rng(4)
    rows, vectors = [], []
    for i in range(400):
        near = vectors[rng.integers(len(vectors))] if vectors and i % 3 else rng.normal(size=32)
        vector = near + rng.normal(size=32) * 0.02 * (i % 5)
        vectors.append(vector)
        rows.append((i, vector.tolist(), i % 2))
    rows += [(500, None, 1), (501, [], 1), (502, [0.0] * 32, 1), (503, [float("nan")] * 32, 1), (504, [None] * 32, 1), (505, rows[0][1], None)]
    rows += [(506, [3 * x for x in rows[0][1]], 0), (507, rows[0][1][:5], 0)]
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")
    found = {r.vec_id: r for r in embedding_dedup.similar_embeddings(frame).collect()}
    usable = [(i, np.array(v) / np.linalg.norm(v), label) for i, v, label in rows if i < 400 or i == 506]
    links = {(a, b) for a, x, k in usable for b, y, m in usable if a != b and k == m and x @ y >= 0.98}
    reported = sum(r.n_links for r in found.values())
    assert len(found) == len(rows) and 0.97 * len(links) <= reported <= len(links) > 300
    assert all((r.component_id, r.n_links, r.kept) == (i, 0, True) for i, r in found.items() if i >= 500 and i != 506)
    assert embedding_dedup.similar_embeddings(frame.limit(0)).count() == 0


def test_url_rules_and_trees(spark):
    rules = {"net/": "block", "example.net/en/": "allow", "org/fr/": "allow"}
    # Made-up addresses.
    cases = {
        "HTTP://A.Example.NET/en/1?x=/a": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "http://example.net/de/": ("example.net", "/de/", "net/", "block"),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
        "http://example.net": ("example.net", "", None, None),
        "http://a.org/fr/x#y": ("a.org", "/fr/x", "org/fr/", "allow"),
        "x://y://z/": ("y:", "//z/", None, None),
        "no address": ("", "", None, None),
        None: ("", "", None, None),
        "": ("", "", None, None),
    }
    rows = spark.createDataFrame(list(enumerate(cases)), "page_id bigint, url string")
    found = {r.page_id: r for r in url_filter.judged_urls(rows, rules).collect()}
    for i, (host, path, rule, verdict) in enumerate(cases.values()):
        assert (found[i].host, found[i].path, found[i].rule) == (host, path, rule)
        assert found[i].verdict == verdict or verdict is None and found[i].verdict in ("allow", "block")
    assert {r.verdict for r in url_filter.judged_urls(rows, {}).collect()} == {"allow"}
    assert url_filter.judged_urls(rows.limit(0), rules).count() == 0


def test_trees_learn_from_the_address(spark):
    # Long addresses full of digits are blocked by rule on one host, short ones allowed on another; a third host has no rule.
    rng = random.Random(6)
    spam = lambda: f"/{rng.randrange(10**15)}/{rng.randrange(10**15)}?a={rng.randrange(10**9)}&b=2"
    rows = [(i, f"http://bad.test{spam()}" if i % 2 else f"http://good.test/{rng.choice(['about', 'news', 'home'])}") for i in range(200)]
    rows += [(1000 + i, f"http://new.test{spam()}" if i % 2 else "http://new.test/contact") for i in range(40)]
    frame = spark.createDataFrame(rows, "page_id bigint, url string")
    found = url_filter.judged_urls(frame, {"bad.test/": "block", "good.test/": "allow"}).where("page_id >= 1000").collect()
    right = sum((r.verdict == "block") == bool(r.page_id % 2) for r in found)
    assert right >= 0.9 * len(found)


def test_one_sided_endings_do_not_decide(spark):
    # Made-up hosts: rules block all labelled .com addresses and allow all .org ones.
    rng = random.Random(7)
    spam = lambda: f"/{rng.randrange(10**15)}?a={rng.randrange(10**9)}"
    rows = [(i, f"http://bad.com{spam()}" if i % 2 else "http://good.org/about") for i in range(200)]
    rows += [(1000 + i, f"http://new.{('com', 'org')[i % 4 // 2]}{spam() if i % 2 else '/home'}") for i in range(40)]
    frame = spark.createDataFrame(rows, "page_id bigint, url string")
    found = url_filter.judged_urls(frame, {"bad.com/": "block", "good.org/": "allow"}).where("page_id >= 1000").collect()
    assert all((r.verdict == "block") == bool(r.page_id % 2) for r in found)


def test_warc_derivatives(spark):
    page = "<html><head><title>T &amp; U</title><style>p{}</style></head><body><!-- no --><p>One<br>two&nbsp;three</p><script>x()</body>"
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=latin-1\r\nX-Made-Up: yes\r\n"
    packed = gzip.compress(page.encode())
    rows = [
        (1, "<urn:uuid:1>", "http://a.test/", "2026-01-01T00:00:00Z", bytearray(head + b"\r\n" + page.encode())),
        (2, "<urn:uuid:2>", "http://b.test/", None, bytearray(head + b"Content-Encoding: gzip\r\nTransfer-Encoding: chunked\r\n\r\n%x\r\n" % len(packed) + packed + b"\r\n0\r\n\r\n")),
        (3, "<urn:uuid:3>", "http://c.test/", None, bytearray(b"HTTP/1.1 200 OK\r\nContent-Type: image/png\r\n\r\n\x89PNG")),
        (4, None, None, None, None),
    ]
    responses = spark.createDataFrame(rows, "page_id bigint, record_id string, target_uri string, date string, block binary")
    records = warc.derivatives(responses)
    found = {(r.page_id, r.record_type): r for r in records.collect()}
    assert set(found) == {(1, "metadata"), (1, "conversion"), (2, "metadata"), (2, "conversion"), (3, "metadata"), (4, "metadata")}
    assert found[1, "conversion"].block.decode() == found[2, "conversion"].block.decode() == "T & U\nOne\ntwo three"
    fields = dict(line.split(": ", 1) for line in found[1, "metadata"].block.decode().splitlines())
    assert fields["http-header-x-made-up"] == "yes" and fields["source-record-id"] == "<urn:uuid:1>"
    assert fields["source-payload-digest"] == warc.digest(page.encode())
    assert fields["conversion-record-id"] == found[1, "conversion"].record_id
    for r in found.values():
        assert r.headers["WARC-Block-Digest"] == warc.digest(bytes(r.block)) and r.refers_to == r.headers.get("WARC-Refers-To")
    # A file of all members is read back record by record.
    text = gzip.decompress(b"".join(bytes(r.member) for r in warc.warc_members(records).collect()))
    for _ in range(len(found)):
        top, _, rest = text.partition(b"\r\n\r\n")
        size = int(dict(line.split(": ", 1) for line in top.decode().split("\r\n")[1:])["Content-Length"])
        assert top.startswith(b"WARC/1.1") and rest[size : size + 4] == b"\r\n\r\n"
        text = rest[size + 4 :]
    assert text == b"" and warc.derivatives(responses.limit(0)).count() == 0


def test_encoded_bodies_are_read_whole():
    # Made-up pages, also in encodings that aren't applied or don't exist.
    raw = zlib.compressobj(wbits=-15)
    bodies = [
        ("gzip", gzip.compress(b"one ") + gzip.compress(b"two")),
        ("deflate", zlib.compress(b"one two")),
        ("deflate", raw.compress(b"one two") + raw.flush()),
        ("br", pa.compress(b"one two", codec="brotli", asbytes=True)),
        ("zstd", pa.compress(b"one two", codec="zstd", asbytes=True)),
        ("gzip", b"one two"),
        ("unheard-of", b"\x00\x01\x02"),
    ]
    found = []
    for name, body in bodies:
        block = b"HTTP/1.1 200 OK\r\nContent-Type: text/plain\r\nContent-Encoding: " + name.encode() + b"\r\n\r\n" + body
        found.append([data for kind, _, data in warc.derived_records("a", "b", None, block) if kind == "conversion"])
    assert found == [[b"one two"]] * 6 + [[]]


def test_endless_markup_is_read_in_linear_time():
    assert warc.plain_text("<script>" * 50_000) == "" and warc.plain_text("<p>a" * 3) == "a\na\na"
    assert pytest.approx(len(warc.plain_text("<" * 100_000))) == 100_000
