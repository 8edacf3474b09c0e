"""Property tests: Spark column expressions against plain-Python statements of the rules."""

from __future__ import annotations

import hashlib
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sieve.functions.parsing import parse_double, parse_int
from sieve.functions.splits import split_bucket

CELL = st.one_of(
    st.from_regex(r"[+-]?[0-9]{1,12}", fullmatch=True),
    st.from_regex(r"[+-]?[0-9]{0,6}\.[0-9]{0,6}", fullmatch=True),
    st.text(alphabet=" 0123456789.+-eNA?\t", max_size=8),
)


def _int_rule(cell: str):
    if re.fullmatch(r"[+-]?[0-9]+", cell) and -(2**31) <= int(cell) < 2**31:
        return int(cell)
    return None


def _double_rule(cell: str):
    if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", cell):
        return float(cell)
    return None


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(cells=st.lists(CELL, min_size=1, max_size=60))
def test_parsing_follows_the_rule(spark, cells):
    df = spark.createDataFrame([(i, c) for i, c in enumerate(cells)], "i int, c string")
    got = df.select("i", parse_int(F.col("c")).alias("n"), parse_double(F.col("c")).alias("d")).collect()
    for row in got:
        cell = cells[row.i]
        assert row.n == _int_rule(cell), cell
        want = _double_rule(cell)
        assert (row.d is None and want is None) or row.d == want, cell


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    keys=st.lists(st.one_of(st.integers(min_value=-(2**62), max_value=2**62), st.text(max_size=12)), min_size=1, max_size=50),
    seed=st.integers(min_value=0, max_value=10**6),
)
def test_split_bucket_follows_md5_rule(spark, keys, seed):
    texts = [str(k) for k in keys]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, k string")
    for row in df.select("i", split_bucket(F.col("k"), seed).alias("b")).collect():
        digest = hashlib.md5(f"{seed}:{texts[row.i]}".encode()).hexdigest()
        assert row.b == int(digest[:8], 16) % 100
