"""Reusable DataFrame operators: cleaning, profiling, dedupe and versions, as-of lookup,
ordered prefix sums, exact metrics, MLlib model helpers, TF-IDF text models, near duplicates."""
