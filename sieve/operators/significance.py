"""Standard errors and p-values of logistic regression coefficients.

The information matrix is a sum over rows, so every pass over the data is one aggregation
whose result has about p^2 / 2 numbers for p terms.  Terms are standardised first, which
keeps the matrix well conditioned whatever units the fields have.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_STEPS = 50
CONVERGED = 1e-10


def estimable(rows: DataFrame, fields: Sequence[str], label: str) -> tuple[DataFrame, list[str]]:
    """The fields whose coefficient has a finite estimate, and the rows to fit them on.

    A field has none if it is constant, or if it holds only 0 and 1 and all rows with one of
    them share one outcome.  Such rows tell nothing about the other fields, so they go with
    the field, which may in turn leave another field without an estimate.
    """
    fields = list(fields)
    while fields:
        y = F.col(label)
        found = rows.agg(
            *(
                F.struct(
                    F.min(c).alias("low"),
                    F.max(c).alias("high"),
                    F.coalesce(F.bool_and(F.col(c).isin(0, 1)), F.lit(False)).alias("flag"),
                    *((F.min(F.when(F.col(c) == v, y)) == F.max(F.when(F.col(c) == v, y))).alias(f"one_sided_{v}") for v in (0, 1)),
                ).alias(c)
                for c in fields
            )
        ).first()
        constant = [c for c in fields if found[c].low == found[c].high]
        decided = {c: v for v in (0, 1) for c in fields if c not in constant and found[c].flag and found[c][f"one_sided_{v}"]}
        if not constant and not decided:
            break
        for c, v in decided.items():
            rows = rows.where(F.col(c) != v)
        fields = [c for c in fields if c not in constant and c not in decided]
    return rows, fields


def _sums(rows: DataFrame, terms: Sequence[Column], y: Column, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradient and information matrix of the log-likelihood at ``weights``, in one pass."""
    n = len(terms)
    margin = sum((float(w) * t for w, t in zip(weights, terms)), F.lit(0.0))
    probed = rows.select(F.array(*terms).alias("x"), y.alias("y"), (1 / (1 + F.exp(-margin))).alias("p"))
    x = F.col("x")
    spread = F.col("p") * (1 - F.col("p"))
    found = probed.agg(
        F.array(*(F.sum((F.col("y") - F.col("p")) * x[i]) for i in range(n))).alias("gradient"),
        F.array(*(F.sum(spread * x[i] * x[j]) for i in range(n) for j in range(i, n))).alias("information"),
    ).first()
    information = np.zeros((n, n))
    information[np.triu_indices(n)] = found.information
    return np.array(found.gradient), information + np.triu(information, 1).T


def logistic_significance(rows: DataFrame, fields: Sequence[str], label: str) -> dict[str, tuple[float, float, float, float]]:
    """Per term ('intercept' or a field): coefficient, standard error, z and two-sided p-value.

    Unpenalised logistic regression of ``label`` (0 or 1) by Newton's method.  Terms without
    a finite estimate are left out; if the outcomes don't vary, that is all of them.
    """
    rows, fields = estimable(rows, fields, label)
    rows = rows.select(*(F.col(c).cast("double").alias(c) for c in (*fields, label))).checkpoint(eager=True)
    outcomes = rows.agg(F.min(label), F.max(label)).first()
    if outcomes[0] == outcomes[1]:
        return {}
    scales = rows.agg(*(F.avg(c) for c in fields), *(F.stddev_samp(c) for c in fields)).first() if fields else []
    means, deviations = np.array(scales[: len(fields)], float), np.array(scales[len(fields) :], float)
    terms = [F.lit(1.0), *((F.col(c) - float(m)) / float(d) for c, m, d in zip(fields, means, deviations))]
    weights = np.zeros(len(terms))
    for _ in range(MAX_STEPS):
        gradient, information = _sums(rows, terms, F.col(label), weights)
        step = np.linalg.lstsq(information, gradient, rcond=None)[0]
        weights = weights + step
        if np.abs(step).max() < CONVERGED:
            break
    # Back to raw units: a linear map of the standardised weights.
    raw = np.diag(np.concatenate(([1.0], 1 / deviations)))
    raw[0, 1:] = -means / deviations
    coefficients = raw @ weights
    errors = np.sqrt(np.diag(raw @ np.linalg.pinv(_sums(rows, terms, F.col(label), weights)[1]) @ raw.T))
    found = {}
    for term, coefficient, error in zip(("intercept", *fields), coefficients, errors):
        z = float(coefficient / error)
        found[term] = (float(coefficient), float(error), z, math.erfc(abs(z) / math.sqrt(2)))
    return found
