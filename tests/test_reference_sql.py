"""Every query with reference SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import pytest

from sieve.plans import census, feed, risk, text
from tests.compare import compare, duck

QUERIES = {
    "heart_typed_load": risk.heart_typed_load,
    "null_counts": risk.null_counts,
    "heart_null_pattern": risk.heart_null_pattern,
    "heart_feature_summary": risk.heart_feature_summary,
    "heart_parse_rejects": risk.heart_parse_rejects,
    "assemble_features": risk.assemble_features,
    "table_profile": risk.table_profile,
    "filter_valid_labels": census.filter_valid_labels,
    "sentinel_to_null": census.sentinel_to_null_query,
    "drop_null_rows": census.drop_null_rows_query,
    "census_strict_clean": census.census_strict_clean,
    "census_category_profile": census.census_category_profile,
    "census_income_by_education": census.census_income_by_education,
    "census_content_duplicates": census.census_content_duplicates,
    "preview_rows": census.preview_rows,
    "keyed_train_test_split": census.keyed_train_test_split,
    "index_categories": census.index_categories,
    "index_label": census.index_label,
    "census_train_only_indexing": census.census_train_only_indexing,
    "stage_dataset": census.stage_dataset,
    "census_inferred_load": census.census_inferred_load,
    "comments_train_dedupe": text.comments_train_dedupe,
    "fill_null_text": text.fill_null_text_query,
    "limit_training_rows": text.limit_training_rows,
    "tokenize": text.tokenize,
    "label_prevalence": text.label_prevalence,
    "label_cooccurrence": text.label_cooccurrence,
    "comment_length_by_label": text.comment_length_by_label,
    "term_document_frequency": text.term_document_frequency,
    "top_terms_per_label": text.top_terms_per_label,
    "comment_text_anomalies": text.comment_text_anomalies,
    "train_test_text_overlap": text.train_test_text_overlap,
    "comments_csv_load": text.comments_csv_load,
    "feed_dedupe_redeliveries": feed.feed_dedupe_redeliveries,
    "latest_comment_version": feed.latest_comment_version,
    "review_labels_latest": feed.review_labels_latest,
    "reviewer_agreement": feed.reviewer_agreement,
    "author_review_rollup": feed.author_review_rollup,
    "hot_thread_share": feed.hot_thread_share,
    "late_arrival_report": feed.late_arrival_report,
    "thread_hourly_volume": feed.thread_hourly_volume,
    "review_version_asof": feed.review_version_asof,
    "review_label_drift": feed.review_label_drift,
    "thread_toxicity_rollup": feed.thread_toxicity_rollup,
    "select_columns": census.select_columns,
    "derive_column": census.derive_column,
    "rename_column": risk.rename_column,
    "drop_column": risk.drop_column,
}

SQL = {**risk.REFERENCE_SQL, **census.REFERENCE_SQL, **text.REFERENCE_SQL, **feed.REFERENCE_SQL}


def test_every_reference_sql_has_a_query():
    assert set(SQL) == set(QUERIES)


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_reference_sql(spark, sf001, name):
    diff = compare(QUERIES[name](spark, sf001), duck(sf001), SQL[name])
    assert diff is None, diff


@pytest.mark.parametrize("name", ["heart_typed_load", "census_strict_clean", "latest_comment_version", "review_version_asof", "term_document_frequency"])
def test_odd_tables_match_reference_sql(spark, data_root, name):
    # A small copy of the tables with nulls, repeated rows and repeated keys.
    odd = f"{data_root}/odd"
    diff = compare(QUERIES[name](spark, odd), duck(odd), SQL[name])
    assert diff is None, diff
