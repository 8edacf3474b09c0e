"""Physical-plan properties that keep the jobs scalable."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from sieve.operators import evaluation
from sieve.operators.text_models import fit_text_models, score_text
from sieve.plans import census, feed, text
from sieve.sources.tables import COMMENT_LABELS


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_exact_auc_windows_run_per_slice(spark):
    df = spark.range(0, 5000).select((F.col("id") % 997 / 997.0).alias("score"), (F.col("id") % 3 == 0).cast("int").alias("label"))
    plan = _plan(evaluation.exact_auc(df, "score", "label", n_slices=8))
    assert "hashpartitioning(_slice" in plan
    # The only window without a partition key is over the per-slice totals.
    assert len(re.findall(r"Window \[.*\], \[\], \[", plan)) <= 1


def test_text_scoring_is_one_narrow_pass(spark, sf0001):
    fitted = fit_text_models(text.comments_train(spark, sf0001), COMMENT_LABELS)
    plan = _plan(score_text(fitted, text.comments_test(spark, sf0001), COMMENT_LABELS, ["comment_id"]))
    assert "Exchange" not in plan and "Join" not in plan and "EvalPython" not in plan


def test_latest_versions_aggregate_before_the_shuffle(spark, sf0001):
    plan = _plan(feed.latest_comment_version(spark, sf0001))
    assert "partial_max" in plan and "partial_min" in plan


def test_reviewer_agreement_forms_no_pairs(spark, sf0001):
    assert "Join" not in _plan(feed.reviewer_agreement(spark, sf0001))


def test_as_of_windows_are_per_key_and_day(spark, sf0001):
    plan = _plan(feed.review_version_asof(spark, sf0001))
    assert re.search(r"hashpartitioning\(_k#\d+, _day#\d+", plan)


def test_scans_read_only_needed_columns(spark, sf0001):
    plan = _plan(census.census_income_by_education(spark, sf0001))
    scan = next(line for line in plan.split("\n") if "FileScan" in line)
    assert "ReadSchema: struct<education:string,income:string>" in scan
    assert "PushedFilters: [In(income" in scan
    late = _plan(feed.late_arrival_report(spark, sf0001))
    assert "comment_text" not in next(line for line in late.split("\n") if "FileScan" in line)
