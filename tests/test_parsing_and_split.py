from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from sieve.functions.parsing import parse_double, parse_int
from sieve.functions.splits import keyed_split, split_bucket
from sieve.sources.heart import heart_rejects, heart_typed
from sieve.sources.tables import HEART_FIELDS


def test_strict_integer_and_decimal_parsing(spark):
    cells = ["12", "+5", "-0", "0012", "20.0", "?", "NA", "", " 5", "5 ", "2147483647", "2147483648", ".5", "5.", "1e3", None]
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    got = {r.c: (r.i, r.d) for r in df.select("c", parse_int(F.col("c")).alias("i"), parse_double(F.col("c")).alias("d")).collect()}
    assert got["12"] == (12, 12.0)
    assert got["+5"] == (5, 5.0)
    assert got["-0"] == (0, 0.0)
    assert got["0012"] == (12, 12.0)
    assert got["20.0"] == (None, 20.0)
    assert got["?"] == (None, None)
    assert got["NA"] == (None, None)
    assert got[""] == (None, None)
    assert got[" 5"] == (None, None)
    assert got["5 "] == (None, None)
    assert got["2147483647"] == (2147483647, 2147483647.0)
    assert got["2147483648"][0] is None
    assert got[".5"] == (None, 0.5)
    assert got["5."] == (None, 5.0)
    assert got["1e3"] == (None, None)
    assert got[None] == (None, None)


def test_heart_schema_is_positional_and_rows_stay(spark):
    # Cell names deliberately differ from the declared names: position decides.
    names = [f"cell{i}" for i in range(16)]
    good = ["1", "64", "4", "0", "0", "0", "0", "0", "0", "162", "134.0", "99.5", "23.02", "89.0", "63", "1"]
    bad = ["?", "20.0", "NA", "", None, "0", "0", "0", "0", "x", "1.5.2", "99", "23", "89", "63", "0"]
    raw = spark.createDataFrame([(1, *good), (2, *bad)], ", ".join(["record_id bigint"] + [f"{n} string" for n in names]))
    typed = {r.record_id: r for r in heart_typed(raw).collect()}
    assert typed[1].male == 1 and typed[1].sysBP == 134.0 and typed[1].TenYearCHD == 1
    assert typed[2].male is None and typed[2].age is None and typed[2].totChol is None and typed[2].sysBP is None
    assert typed[2].diaBP == 99.0
    rejects = {(r.record_id, r.field): r.raw_value for r in heart_rejects(raw).collect()}
    # Missing cells (NA, empty, null) are not rejects; unparsable ones are.
    assert rejects == {(2, "cell0"): "?", (2, "cell1"): "20.0", (2, "cell9"): "x", (2, "cell10"): "1.5.2"}
    assert [f.name for f in heart_typed(raw).schema.fields][1:] == [n for n, _ in HEART_FIELDS]


def _python_bucket(seed: int, key) -> int:
    return int(hashlib.md5(f"{seed}:{key}".encode()).hexdigest()[:8], 16) % 100


def test_keyed_split_matches_md5_rule_and_ignores_partitioning(spark):
    df = spark.range(0, 3000).withColumnRenamed("id", "row_id")
    got = {r.row_id: r.b for r in df.select("row_id", split_bucket(F.col("row_id"), 1234).alias("b")).collect()}
    assert all(got[k] == _python_bucket(1234, k) for k in range(0, 3000, 7))
    train_a, test_a = keyed_split(df.repartition(1), "row_id", 1234)
    train_b, test_b = keyed_split(df.repartition(13).orderBy(F.rand(5)), "row_id", 1234)

    def ids(d):
        return sorted(r.row_id for r in d.collect())

    assert ids(train_a) == ids(train_b) and ids(test_a) == ids(test_b)
    assert not set(ids(train_a)) & set(ids(test_a))
    assert len(ids(train_a)) + len(ids(test_a)) == 3000


def test_string_keys_split_by_text(spark):
    df = spark.createDataFrame([("a1",), ("a1",), ("ff09",)], "k string")
    rows = df.select("k", split_bucket(F.col("k"), 123).alias("b")).collect()
    assert all(r.b == _python_bucket(123, r.k) for r in rows)


def test_utc_hours_and_dates_ignore_the_session_time_zone(spark):
    import calendar
    import datetime as dt

    from sieve.functions.timeutil import utc_date, utc_hour_start

    epoch = calendar.timegm(dt.datetime(2026, 3, 1, 23, 45, 10).timetuple())
    df = spark.range(1).select(F.timestamp_seconds(F.lit(epoch)).alias("t"))
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "Asia/Kolkata", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            row = df.select(
                F.unix_seconds(utc_hour_start(F.col("t"))).alias("s"), utc_date(F.col("t")).alias("d")
            ).first()
            assert row.s == epoch - epoch % 3600
            assert row.d == dt.date(2026, 3, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_sentinels_match_exactly_unless_trimmed(spark):
    from sieve.operators.cleaning import sentinel_to_null

    df = spark.createDataFrame([("?",), (" ?",), ("? ",), ("NA",), (None,), (" Sales",)], "c string")
    exact = [r.c for r in sentinel_to_null(df, ["?"]).collect()]
    assert exact == [None, " ?", "? ", "NA", None, " Sales"]
    trimmed = [r.c for r in sentinel_to_null(df, ["?"], trim=True).collect()]
    assert trimmed == [None, None, None, "NA", None, " Sales"]
    twice = sentinel_to_null(sentinel_to_null(df, ["?"]), ["?"]).collect()
    assert [r.c for r in twice] == exact
