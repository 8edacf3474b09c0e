from __future__ import annotations

import datetime as dt
import random

from sieve.operators import versions as versions_module
from sieve.operators.versions import as_of, first_delivery, latest_per_key


def _ts(day: int, hour: int, minute: int = 0) -> dt.datetime:
    return dt.datetime(2026, 3, day, hour, minute)


def test_as_of_equals_brute_force(spark):
    rng = random.Random(7)
    versions = []
    event_id = 0
    for key in ("hot", "k1", "k2", "k3"):
        n = 300 if key == "hot" else 8
        for _ in range(n):
            event_id += 1
            t = _ts(rng.randint(1, 6), rng.randint(0, 23), rng.choice([0, 30]))
            versions.append((key, event_id, t))
    versions.append(("k1", 9999, None))
    lookups = []
    for i in range(200):
        key = rng.choice(["hot", "k1", "k2", "k3", "unknown"])
        lookups.append((i, key, _ts(rng.randint(1, 7), rng.randint(0, 23), rng.choice([0, 15, 30]))))
    lk = spark.createDataFrame(lookups, "review_id int, key string, at timestamp")
    vs = spark.createDataFrame(versions, "key string, event_id int, event_time timestamp")
    got = {r.review_id: (r.event_id, r.event_time) for r in as_of(lk, vs, "key", "at", "event_time", "event_id").collect()}
    assert len(got) == len(lookups)
    for rid, key, at in lookups:
        cands = [(t, e) for k, e, t in versions if k == key and t is not None and t <= at]
        want = max(cands) if cands else None
        assert got[rid] == ((want[1], want[0]) if want else (None, None)), rid


def test_as_of_leaves_out_versions_without_a_lookup(spark, monkeypatch):
    """A null key meets the versions of the same day that have none either."""
    kept, split = [], versions_module.split_by_key
    monkeypatch.setattr(versions_module, "split_by_key", lambda *a: kept.append(split(*a)) or kept[-1])
    rows = [(f"k{i}", i, _ts(1, 1)) for i in range(400)] + [(None, 400, _ts(2, 1))]
    vs = spark.createDataFrame(rows, "key string, event_id int, event_time timestamp")
    asked = [(1, "k7", _ts(3, 1)), (1, "k7", _ts(3, 1)), (2, None, _ts(2, 2)), (3, None, _ts(3, 1)), (4, "new", _ts(1, 2))]
    lk = spark.createDataFrame(asked, "review_id int, key string, at timestamp")
    found = as_of(lk, vs, "key", "at", "event_time", "event_id").collect()
    assert sorted((r.review_id, r.event_id or 0) for r in found) == [(1, 7), (1, 7), (2, 400), (3, 0), (4, 0)]
    assert kept[0][0].count() < 10


def test_first_delivery_and_latest_version(spark):
    rows = [
        (1, "c", _ts(1, 1), _ts(1, 2)),
        (1, "c", _ts(1, 1), _ts(1, 1)),
        (2, "c", None, _ts(1, 3)),
        (3, "c", _ts(1, 1), _ts(1, 4)),
        (4, "d", None, _ts(1, 5)),
    ]
    df = spark.createDataFrame(rows, "event_id int, comment_id string, event_time timestamp, ingest_time timestamp")
    events = first_delivery(df, "event_id", "ingest_time")
    got = {r.event_id: r.ingest_time for r in events.collect()}
    assert got == {1: _ts(1, 1), 2: _ts(1, 3), 3: _ts(1, 4), 4: _ts(1, 5)}
    latest = {r.comment_id: (r.event_id, r.n) for r in latest_per_key(events, "comment_id", ["event_time", "event_id"], "n").collect()}
    # Null times rank lowest; equal times go to the larger event id.
    assert latest == {"c": (3, 3), "d": (4, 1)}
