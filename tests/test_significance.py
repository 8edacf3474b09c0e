"""Significance of logistic coefficients against a small dense computation."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from sieve.operators.significance import logistic_significance
from sieve.plans import risk


def dense(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Coefficients and standard errors in raw units, all rows in one matrix."""
    x = np.column_stack((np.ones(len(x)), x))
    weights = np.zeros(x.shape[1])
    for _ in range(40):
        p = 1 / (1 + np.exp(-x @ weights))
        information = x.T @ (x * (p * (1 - p))[:, None])
        weights = weights + np.linalg.solve(information, x.T @ (y - p))
    return weights, np.sqrt(np.diag(np.linalg.inv(information)))


def test_heart_factors_match_a_dense_fit(spark, sf001):
    found = {r.term: r for r in risk.risk_factor_significance(spark, sf001).collect()}
    rows = [r.asDict() for r in risk.clean_records(spark, sf001).collect()]
    factors = [c for c in rows[0] if c not in ("record_id", "TenYearCHD")]
    assert set(found) == {"intercept", *factors} and len(factors) == 14
    # Fields that can't be estimated go, and with them the rows that decide it.
    for c in factors:
        if found[c].coefficient is None:
            flagged = [r for r in rows if r[c] == 1]
            assert len({r["TenYearCHD"] for r in flagged}) <= 1
            rows = [r for r in rows if r[c] != 1]
    used = [c for c in factors if found[c].coefficient is not None]
    weights, errors = dense(np.array([[r[c] for c in used] for r in rows], float), np.array([r["TenYearCHD"] for r in rows], float))
    for term, weight, error in zip(("intercept", *used), weights, errors):
        r = found[term]
        assert (r.coefficient, r.std_error) == (pytest.approx(weight, rel=1e-6), pytest.approx(error, rel=1e-6))
        assert r.p_value == pytest.approx(math.erfc(abs(weight / error) / math.sqrt(2)), abs=1e-6)


def test_fields_without_an_estimate_are_found_one_after_another(spark):
    # Invented rows: "sure" decides the outcome wherever it is 1, and only there does "late" vary.
    rng = random.Random(8)
    rows = [(1, i % 2, 5.0, rng.random(), 1) for i in range(20)]
    rows += [(0, 0, 5.0, x := rng.random(), int(rng.random() < x)) for _ in range(300)]
    found = logistic_significance(spark.createDataFrame(rows, "sure int, late int, same double, x double, y int"), ["sure", "late", "same", "x"], "y")
    assert set(found) == {"intercept", "x"}
    weights, errors = dense(np.array([[r[3]] for r in rows[20:]]), np.array([r[4] for r in rows[20:]], float))
    assert found["x"][:2] == pytest.approx((weights[1], errors[1]), rel=1e-6)
    assert logistic_significance(spark.createDataFrame([(1, 0)], "x int, y int"), ["x"], "y") == {}
    assert logistic_significance(spark.createDataFrame([], "x int, y int"), ["x"], "y") == {}
