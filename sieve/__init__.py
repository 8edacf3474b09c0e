"""sieve: classification workloads as Spark jobs.

Loads raw tables (CSV or Parquet), profiles and cleans them, builds TF-IDF and
categorical features, makes reproducible keyed train/test splits, trains
logistic regression, decision trees, random forests and per-label text models
with MLlib, scores new rows in batch or as a stream, and evaluates with exact,
distributed metrics.  Every job is a function of a SparkSession and a folder of
tables that returns a DataFrame.

Layout:
  sources/    readers and writers: declared table schemas, CSV staging, typed parsing
  functions/  column expressions: strict parsing, tokens, keyed split buckets
  operators/  reusable DataFrame operators: cleaning, dedupe, profiling,
              features, models, evaluation, ordered scans, similarity
  plans/      end-to-end jobs over the heart, census, comment and feed tables
  streaming/  Structured Streaming jobs over the comment feed
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
