"""Comment moderation jobs: TF-IDF features, six independent label models,
batch scoring, holdout evaluation and text-table analytics.

Training uses every labelled row as given (repeats included); analytics that
describe comments count each comment_id once, since repeated ids are copies.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sieve.functions.splits import keyed_split, random_split
from sieve.operators import evaluation, models
from sieve.operators.similarity import near_duplicate_pairs
from sieve.operators.cleaning import fill_null_text
from sieve.operators.text_models import (
    TEXT_REG_PARAM,
    bucket_of_tokens,
    featurizer,
    fit_text_models,
    hashing,
    score_text,
    sparse_entries,
    tokens_of,
)
from sieve.session import scratch_path
from sieve.sources.csv_io import read_csv_typed, stage_csv
from sieve.sources.tables import COMMENT_LABELS, COMMENTS_TRAIN_SCHEMA, read_table

TEXT_SEED = 123
TRIAL_ROWS = 5000
# Whole-text values that mean "missing" in exported comment files.
TEXT_MARKERS = ["NA", "N/A", "null", "nan", "?"]
LONG_TEXT_CHARS = 5000
# The white-space characters the tokenizer splits on.
WHITESPACE_CLASS = "[ \\t\\n\\x0B\\f\\r]"


def comments_train(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labelled comments, read with their declared schema (repeats included)."""
    return read_table(spark, tables_dir, "comments_train")


def comments_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The comments to score, read with their declared schema."""
    return read_table(spark, tables_dir, "comments_test")


def distinct_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """comments_train with one row per comment_id (rows with equal ids are copies)."""
    return comments_train(spark, tables_dir).dropDuplicates(["comment_id"])


# ---------------------------------------------------------------- features


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """comment_id and the lower-case whitespace token list of each test comment."""
    return tokens_of(comments_test(spark, tables_dir)).select("comment_id", "tokens")


def hashing_tf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (comment, bucket) the raw token count in 2^18 hash buckets."""
    tf = hashing("tokens", "tf").transform(tokens_of(comments_test(spark, tables_dir)))
    return tf.select("comment_id", F.explode(sparse_entries("tf")).alias("e")).select(
        "comment_id", F.col("e.index").cast("int").alias("bucket"), F.col("e.value").alias("tf")
    )


def idf_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Document frequency and ln((N + 1) / (df + 1)) per bucket of the labelled comments.

    Each document contributes its distinct buckets once; the count is a grouped
    aggregate with map-side combining, and N is a scalar subquery.
    """
    docs = hashing("tokens", "tf").transform(tokens_of(comments_train(spark, tables_dir)))
    n_docs = docs.select(F.count(F.lit(1))).scalar()
    buckets = docs.select(F.explode(F.unwrap_udt(F.col("tf"))["indices"]).alias("bucket"))
    return buckets.groupBy(F.col("bucket").cast("int").alias("bucket")).agg(F.count(F.lit(1)).alias("doc_freq")).select(
        "bucket", "doc_freq", F.log((n_docs + 1) / (F.col("doc_freq") + 1)).cast("double").alias("idf")
    )


def tfidf_transform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test-comment bucket counts weighted by the IDF of the labelled comments."""
    train = fill_null_text(comments_train(spark, tables_dir), ["comment_text"])
    fitted = featurizer().fit(train)
    test = fill_null_text(comments_test(spark, tables_dir), ["comment_text"])
    return fitted.transform(test).select("comment_id", F.explode(sparse_entries("features")).alias("e")).select(
        "comment_id", F.col("e.index").cast("int").alias("bucket"), F.col("e.value").alias("tfidf")
    )


def fill_null_text_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Comments to score with null text replaced by the empty string."""
    return fill_null_text(comments_test(spark, tables_dir), ["comment_text"]).select("comment_id", "comment_text")


def limit_training_rows(spark: SparkSession, tables_dir: str, n: int = TRIAL_ROWS) -> DataFrame:
    """The first n labelled rows in comment_id order (a top-n, not a full sort)."""
    return comments_train(spark, tables_dir).orderBy("comment_id").limit(n)


def comments_train_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per labelled comment_id; repeated deliveries are exact copies."""
    return distinct_comments(spark, tables_dir)


def comments_csv_load(spark: SparkSession, tables_dir: str, landing_root: str | None = None) -> DataFrame:
    """Stage labelled comments as CSV and read them back as many-line records."""
    source = comments_train(spark, tables_dir)
    folder = stage_csv(source, landing_root or scratch_path(spark, "comments-landing"))
    back = read_csv_typed(spark, folder, COMMENTS_TRAIN_SCHEMA, multi_line=True)
    expected = source.select(F.count(F.lit(1))).scalar()
    ok = back.agg(F.count(F.lit(1)).alias("n")).select((F.col("n") == expected).alias("ok")).first()["ok"]
    if not ok:
        raise RuntimeError(f"staged comments at {folder} lost or gained rows")
    return back


# ---------------------------------------------------------------- models


def fit_all_labels(spark: SparkSession, tables_dir: str, reg_param: float = TEXT_REG_PARAM):
    """The featurizer and six label models fitted on all labelled comments."""
    return fit_text_models(comments_train(spark, tables_dir), COMMENT_LABELS, reg_param=reg_param)


def random_train_test_split(spark: SparkSession, tables_dir: str, seed: int = 123, train_share: float = 0.8) -> DataFrame:
    """Every labelled comment with the side a seeded random split puts it on."""
    return random_split(comments_train(spark, tables_dir), seed, train_share)


def text_scores(spark: SparkSession, tables_dir: str, keep: tuple[str, ...] = ("comment_id",)) -> DataFrame:
    """Six class-1 probabilities for every test comment from models trained on all labelled rows."""
    fitted = fit_all_labels(spark, tables_dir)
    return score_text(fitted, comments_test(spark, tables_dir), COMMENT_LABELS, list(keep))


def text_multilabel_scores(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Train six label models on all labelled comments, score every test comment,
    write the score table keyed by comment_id and return it."""
    path = f"{(output_path or scratch_path(spark, 'comment-scores')).rstrip('/')}/run-{uuid.uuid4().hex[:12]}"
    fitted = fit_all_labels(spark, tables_dir)
    # Keep the fitted featurizer and six label models beside the scores.
    fitted.write().save(f"{path}/_models")
    scores = score_text(fitted, comments_test(spark, tables_dir), COMMENT_LABELS, ["comment_id"])
    scores.write.mode("errorifexists").parquet(f"{path}/scores")
    return spark.read.parquet(f"{path}/scores")


def text_subset_trial(spark: SparkSession, tables_dir: str, n: int = TRIAL_ROWS) -> DataFrame:
    """Toxic-label trial: IDF on all rows, model on the first n by comment_id, score all rows."""
    train_all = fill_null_text(comments_train(spark, tables_dir), ["comment_text"])
    feat_model = featurizer().fit(train_all)
    features = feat_model.transform(train_all).select("comment_id", "toxic", "features").checkpoint(eager=True)
    # A global limit leaves one partition, which suits a trial: each iteration of the fit
    # sends one gradient as wide as the feature space per partition.
    subset = features.orderBy("comment_id").limit(n)
    lr = models.logistic(label="toxic", reg_param=TEXT_REG_PARAM).fit(
        subset.withColumn("toxic", F.col("toxic").cast("double"))
    )
    proba = models.positive_probability("probability")
    return lr.transform(features).select("comment_id", proba.alias("proba")).select(
        "comment_id", "proba", F.when(F.col("proba") > 0.5, 1.0).otherwise(0.0).alias("prediction")
    )


def label_rows(df: DataFrame, value_cols: dict[str, str]) -> DataFrame:
    """Unpivot per-label columns into one row per label.

    ``value_cols`` maps an output name to a column-name pattern, e.g.
    ``{"y": "y_{}", "p": "{}"}`` turns columns y_toxic and toxic into rows
    (label='toxic', y, p).  Other columns are carried along.  A narrow
    transformation: six output rows per input row, no shuffle.
    """
    unpivoted = {pattern.format(label) for pattern in value_cols.values() for label in COMMENT_LABELS}
    keep = [c for c in df.columns if c not in unpivoted]
    entries = [
        F.struct(F.lit(label).alias("label"), *[F.col(pattern.format(label)).alias(name) for name, pattern in value_cols.items()])
        for label in COMMENT_LABELS
    ]
    return df.select(*keep, F.explode(F.array(*entries)).alias("_l")).select(*keep, "_l.*")


def multilabel_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per label: training rows and positives, intercept and training AUC."""
    train = comments_train(spark, tables_dir)
    fitted = fit_text_models(train, COMMENT_LABELS)
    intercepts = {label: float(stage.intercept) for label, stage in zip(COMMENT_LABELS, fitted.stages[3:])}
    scored = score_text(fitted, train, COMMENT_LABELS, [F.col(l).alias(f"y_{l}") for l in COMMENT_LABELS], as_float=False)
    long = label_rows(scored, {"y": "y_{}", "p": "{}"})
    auc = evaluation.exact_auc(long, "p", "y", by=["label"])
    intercept_col = F.create_map(*[x for label in COMMENT_LABELS for x in (F.lit(label), F.lit(intercepts[label]))])
    return auc.select(
        "label",
        (F.col("n_pos") + F.col("n_neg")).alias("n_train"),
        F.col("n_pos"),
        intercept_col[F.col("label")].alias("intercept"),
        F.col("auc").alias("train_auc"),
    )


def join_scores(tables: dict[str, DataFrame], key: str) -> DataFrame:
    """Inner equi-join of per-label score tables (key, score) into one wide row per key.

    Each table must hold one row per key; the joins all use the same key, so
    after the first shuffle the remaining joins are co-partitioned.
    """
    out = None
    for label, table in tables.items():
        renamed = table.select(key, F.col("score").alias(label))
        out = renamed if out is None else out.join(renamed, key, "inner")
    return out


def flag_toxic_comments(spark: SparkSession, tables_dir: str, threshold: float = 0.5) -> DataFrame:
    """(comment, label) pairs whose probability reaches the threshold, with the text."""
    scored = text_scores(spark, tables_dir, keep=("comment_id", "comment_text"))
    long = label_rows(scored, {"probability": "{}"})
    return long.where(F.col("probability") >= threshold).select(
        "comment_id", "label", "probability", F.col("comment_text").alias("text")
    )


def _holdout_scores(spark: SparkSession, tables_dir: str, labels: list[str], reg_param: float) -> tuple[DataFrame, DataFrame]:
    train, test = keyed_split(comments_train(spark, tables_dir), "comment_id", TEXT_SEED)
    fitted = fit_text_models(train, labels, reg_param=reg_param)
    scored = score_text(fitted, test, labels, [F.col(l).alias(f"y_{l}") for l in labels], as_float=False)
    return train, scored


def text_holdout_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per label on a keyed holdout (seed 123): counts, accuracy and exact AUC."""
    train, scored = _holdout_scores(spark, tables_dir, COMMENT_LABELS, TEXT_REG_PARAM)
    long = label_rows(scored.checkpoint(eager=True), {"y": "y_{}", "p": "{}"})
    n_train = train.select(F.count(F.lit(1))).scalar()
    stats = long.groupBy("label").agg(
        F.count(F.lit(1)).alias("n_test"),
        F.count_if(F.col("y") == 1).alias("n_test_pos"),
        F.try_divide(F.count_if((F.col("p") > 0.5).cast("int") == F.col("y")), F.count(F.lit(1))).cast("double").alias("accuracy"),
    )
    auc = evaluation.exact_auc(long, "p", "y", by=["label"]).select("label", "auc")
    return stats.join(auc, "label", "left").select("label", n_train.alias("n_train"), "n_test", "n_test_pos", "accuracy", "auc")


def text_threshold_sweep(
    spark: SparkSession, tables_dir: str, thresholds: tuple[float, ...] = (0.1, 0.2, 0.3, 0.5, 0.7)
) -> DataFrame:
    """Per label, holdout precision, recall and F1 of the text models at several cut-offs.

    Rare labels rarely reach 0.5; the sweep shows which flag threshold gives
    moderators a useful queue.  All labels and cut-offs come from one grouped
    aggregation over the scored holdout.
    """
    _, scored = _holdout_scores(spark, tables_dir, COMMENT_LABELS, TEXT_REG_PARAM)
    long = label_rows(scored, {"y": "y_{}", "p": "{}"})
    return evaluation.threshold_metrics(long, "p", "y", thresholds, by=["label"])


def text_regparam_sweep(spark: SparkSession, tables_dir: str, reg_params: tuple[float, ...] = (0.01, 0.1, 1.0)) -> DataFrame:
    """Holdout accuracy and AUC of the toxic model for several penalties."""
    out = None
    for reg in reg_params:
        _, scored = _holdout_scores(spark, tables_dir, ["toxic"], reg)
        scored = scored.checkpoint(eager=True)
        auc = evaluation.exact_auc(scored, "toxic", "y_toxic").select("auc").scalar()
        row = scored.agg(
            F.count(F.lit(1)).alias("n_test"),
            F.try_divide(F.count_if((F.col("toxic") > 0.5).cast("int") == F.col("y_toxic")), F.count(F.lit(1))).cast("double").alias("accuracy"),
        ).select(F.lit(float(reg)).alias("reg_param"), "n_test", "accuracy", auc.alias("auc"))
        out = row if out is None else out.unionByName(row)
    return out


# ---------------------------------------------------------------- analytics


def label_prevalence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per label: distinct comments, positives and the positive rate."""
    rows = [
        F.struct(F.lit(label).alias("label"), F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col(label) == 1).alias("n_pos"))
        for label in COMMENT_LABELS
    ]
    return distinct_comments(spark, tables_dir).agg(F.array(*rows).alias("r")).select(F.inline("r")).select(
        "label", "n_rows", "n_pos", F.try_divide(F.col("n_pos"), F.col("n_rows")).cast("double").alias("rate")
    )


def label_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Comments carrying both labels of each ordered label pair, diagonal included."""
    rows = [
        F.struct(
            F.lit(a).alias("label_a"), F.lit(b).alias("label_b"), F.count_if((F.col(a) == 1) & (F.col(b) == 1)).alias("n_both")
        )
        for a in COMMENT_LABELS
        for b in COMMENT_LABELS
    ]
    return distinct_comments(spark, tables_dir).agg(F.array(*rows).alias("r")).select(F.inline("r"))


def comment_length_by_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per label and value: comments, mean and max length in code points, mean token count."""
    docs = tokens_of(distinct_comments(spark, tables_dir)).select(
        *COMMENT_LABELS,
        F.coalesce(F.char_length("comment_text"), F.lit(0)).alias("chars"),
        F.size("tokens").alias("n_tokens"),
    )
    long = label_rows(docs, {"value": "{}"})
    return long.groupBy("label", F.col("value").cast("int").alias("value")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("chars").alias("mean_chars"),
        F.max("chars").cast("bigint").alias("max_chars"),
        F.avg("n_tokens").alias("mean_tokens"),
    )


def _doc_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct comment: its labels and distinct non-empty tokens."""
    return tokens_of(distinct_comments(spark, tables_dir)).select(
        "comment_id", *COMMENT_LABELS, F.array_distinct(F.array_remove("tokens", "")).alias("terms")
    )


def top_terms_per_label(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """Per label, the k tokens found in the most positive comments.

    ``row_number() <= k`` lets Spark insert a partial per-group limit before the
    shuffle, so each map task sends at most k candidates per label.
    """
    docs = _doc_tokens(spark, tables_dir)
    positive = label_rows(docs.drop("comment_id"), {"value": "{}"}).where(F.col("value") == 1)
    counts = positive.select("label", F.explode("terms").alias("token")).groupBy("label", "token").agg(
        F.count(F.lit(1)).alias("doc_count")
    )
    w = Window.partitionBy("label").orderBy(F.col("doc_count").desc(), F.col("token").asc())
    return counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k).select(
        "label", "rank", "token", "doc_count"
    )


def term_document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct token with the comments containing it and its total occurrences."""
    docs = tokens_of(distinct_comments(spark, tables_dir)).select("comment_id", F.explode("tokens").alias("token"))
    # Per-comment counts first: rows of a comment are already co-located after
    # the dedupe shuffle on comment_id, so this step needs no new exchange.
    per_doc = docs.groupBy("comment_id", "token").agg(F.count(F.lit(1)).alias("tf"))
    return per_doc.groupBy("token").agg(F.count(F.lit(1)).alias("doc_freq"), F.sum("tf").cast("bigint").alias("term_freq"))


def hash_bucket_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buckets that two or more distinct training tokens hash into."""
    tokens = tokens_of(comments_train(spark, tables_dir)).select(F.explode("tokens").alias("token")).distinct()
    bucketed = bucket_of_tokens(tokens, "token")
    return (
        bucketed.groupBy(F.col("bucket").cast("int").alias("bucket"))
        .agg(F.count(F.lit(1)).alias("n_tokens"), F.sort_array(F.collect_list("token")).alias("tokens"))
        .where(F.col("n_tokens") >= 2)
    )


def _anomaly_counts(df: DataFrame, table_name: str) -> DataFrame:
    t = F.col("comment_text")
    categories = {
        "null": t.isNull(),
        "empty": t == "",
        "blank": t.rlike(f"^{WHITESPACE_CLASS}+$"),
        "marker": t.isin(*TEXT_MARKERS),
        "long": F.char_length(t) > LONG_TEXT_CHARS,
    }
    rows = [F.struct(F.lit(name).alias("category"), F.count_if(cond).alias("n")) for name, cond in categories.items()]
    return df.agg(F.array(*rows).alias("r")).select(F.lit(table_name).alias("table_name"), F.inline("r"))


def comment_text_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing, empty, blank, marker-only and overlong texts per comment table."""
    return _anomaly_counts(comments_train(spark, tables_dir), "comments_train").unionByName(
        _anomaly_counts(comments_test(spark, tables_dir), "comments_test")
    )


def normalized_text(col: str = "comment_text") -> F.Column:
    """Text with surrounding white space removed and lower-cased."""
    trimmed = F.regexp_replace(F.col(col), f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", "")
    return F.lower(trimmed)


def train_test_text_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test comments whose normalised text also occurs among labelled comments.

    The training side is reduced to one row per normalised text before the
    join, so a text repeated many times is a single build row.
    """
    train = (
        comments_train(spark, tables_dir)
        .select("comment_id", normalized_text().alias("norm"))
        .where(F.col("norm").isNotNull() & (F.col("norm") != ""))
        .groupBy("norm")
        .agg(F.count_distinct("comment_id").alias("n_train"))
    )
    test = comments_test(spark, tables_dir).select("comment_id", normalized_text().alias("norm")).where(
        F.col("norm").isNotNull() & (F.col("norm") != "")
    )
    return test.join(train, "norm", "inner").select("comment_id", "n_train")


def near_duplicate_comments(
    spark: SparkSession, tables_dir: str, threshold: float = 0.8, min_terms: int = 5
) -> DataFrame:
    """Pairs of comments (labelled or not) whose distinct-token sets are nearly identical."""
    train = distinct_comments(spark, tables_dir).select("comment_id", "comment_text")
    test = comments_test(spark, tables_dir).select("comment_id", "comment_text")
    docs = tokens_of(train.unionByName(test)).select(
        "comment_id", F.array_distinct(F.array_remove("tokens", "")).alias("terms")
    )
    docs = docs.where(F.size("terms") >= min_terms)
    return near_duplicate_pairs(docs, "comment_id", "terms", threshold)


# ---------------------------------------------------------------- reference SQL
# DuckDB statements of what the exactly-defined comment queries return, over
# views named comments_train and comments_test.  Tests compare the Spark jobs
# with them.

_WS = "[ \\t\\n\\x0B\\f\\r]"


def _lower_sql(text: str) -> str:
    """Unicode default lower case: DuckDB's lower() maps U+0130 to a bare 'i', the
    default mapping is 'i' followed by U+0307."""
    return f"lower(replace({text}, chr(304), 'i' || chr(775)))"


def _tokens_sql(text: str) -> str:
    """The tokenizer's rule in DuckDB: lower-case, split at single white-space
    characters, drop trailing empty tokens; white space only gives no token."""
    t = f"coalesce({text}, '')"
    return (
        f"CASE WHEN {t} <> '' AND regexp_full_match({t}, '{_WS}+') THEN []::VARCHAR[] "
        f"ELSE regexp_split_to_array({_lower_sql(f"regexp_replace({t}, '{_WS}+$', '')")}, '{_WS}') END"
    )


DISTINCT_COMMENTS_SQL = "SELECT DISTINCT * FROM comments_train"
FILL_NULL_TEXT_SQL = "SELECT comment_id, coalesce(comment_text, '') AS comment_text FROM comments_test"
LIMIT_TRAINING_ROWS_SQL = "SELECT * FROM comments_train ORDER BY comment_id LIMIT 5000"
TOKENS_SQL = f"SELECT comment_id, {_tokens_sql('comment_text')} AS tokens FROM comments_test"

LABEL_PREVALENCE_SQL = " UNION ALL ".join(
    f"SELECT '{l}' AS label, count(*) AS n_rows, count(*) FILTER (WHERE {l} = 1) AS n_pos, "
    f"(count(*) FILTER (WHERE {l} = 1)) / count(*)::DOUBLE AS rate FROM ({DISTINCT_COMMENTS_SQL})"
    for l in COMMENT_LABELS
)

LABEL_COOCCURRENCE_SQL = " UNION ALL ".join(
    f"SELECT '{a}' AS label_a, '{b}' AS label_b, count(*) FILTER (WHERE {a} = 1 AND {b} = 1) AS n_both "
    f"FROM ({DISTINCT_COMMENTS_SQL})"
    for a in COMMENT_LABELS
    for b in COMMENT_LABELS
)

COMMENT_LENGTH_BY_LABEL_SQL = (
    f"WITH d AS (SELECT *, coalesce(length(comment_text), 0) AS chars, len({_tokens_sql('comment_text')}) AS n_tokens "
    f"FROM ({DISTINCT_COMMENTS_SQL})) "
    + " UNION ALL ".join(
        f"SELECT '{l}' AS label, {l}::INTEGER AS value, count(*) AS n, avg(chars) AS mean_chars, "
        f"max(chars)::BIGINT AS max_chars, avg(n_tokens) AS mean_tokens FROM d GROUP BY {l}"
        for l in COMMENT_LABELS
    )
)

TERM_DOCUMENT_FREQUENCY_SQL = (
    f"WITH t AS (SELECT comment_id, unnest({_tokens_sql('comment_text')}) AS token FROM ({DISTINCT_COMMENTS_SQL})) "
    "SELECT token, count(DISTINCT comment_id) AS doc_freq, count(*) AS term_freq FROM t GROUP BY token"
)

TOP_TERMS_PER_LABEL_SQL = (
    f"WITH t AS (SELECT DISTINCT comment_id, unnest({_tokens_sql('comment_text')}) AS token, "
    + ", ".join(COMMENT_LABELS)
    + f" FROM ({DISTINCT_COMMENTS_SQL})), c AS ("
    + " UNION ALL ".join(
        f"SELECT '{l}' AS label, token, count(DISTINCT comment_id) AS doc_count FROM t WHERE {l} = 1 AND token <> '' GROUP BY token"
        for l in COMMENT_LABELS
    )
    + "), r AS (SELECT label, token, doc_count, row_number() OVER (PARTITION BY label ORDER BY doc_count DESC, token) AS rank FROM c) "
    "SELECT label, rank::INTEGER AS rank, token, doc_count FROM r WHERE rank <= 20"
)

TEXT_ANOMALIES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{cat}' AS category, count(*) FILTER (WHERE {cond}) AS n FROM {t}"
    for t in ("comments_train", "comments_test")
    for cat, cond in (
        ("null", "comment_text IS NULL"),
        ("empty", "comment_text = ''"),
        ("blank", f"regexp_full_match(comment_text, '{_WS}+')"),
        ("marker", "comment_text IN ('NA', 'N/A', 'null', 'nan', '?')"),
        ("long", "length(comment_text) > 5000"),
    )
)

_NORMALIZED = _lower_sql(f"regexp_replace(comment_text, '^{_WS}+|{_WS}+$', '', 'g')")

TRAIN_TEST_TEXT_OVERLAP_SQL = (
    f"WITH tr AS (SELECT {_NORMALIZED} AS norm, count(DISTINCT comment_id) AS n_train FROM comments_train "
    f"WHERE comment_text IS NOT NULL GROUP BY norm HAVING norm <> ''), "
    f"te AS (SELECT comment_id, {_NORMALIZED} AS norm FROM comments_test WHERE comment_text IS NOT NULL) "
    "SELECT te.comment_id, tr.n_train FROM te JOIN tr USING (norm) WHERE te.norm <> ''"
)

# Labelled comments staged as CSV and read back must equal the table.
STAGED_COMMENTS_SQL = "SELECT * FROM comments_train"

REFERENCE_SQL = {
    "comments_train_dedupe": DISTINCT_COMMENTS_SQL,
    "fill_null_text": FILL_NULL_TEXT_SQL,
    "limit_training_rows": LIMIT_TRAINING_ROWS_SQL,
    "tokenize": TOKENS_SQL,
    "label_prevalence": LABEL_PREVALENCE_SQL,
    "label_cooccurrence": LABEL_COOCCURRENCE_SQL,
    "comment_length_by_label": COMMENT_LENGTH_BY_LABEL_SQL,
    "term_document_frequency": TERM_DOCUMENT_FREQUENCY_SQL,
    "top_terms_per_label": TOP_TERMS_PER_LABEL_SQL,
    "comment_text_anomalies": TEXT_ANOMALIES_SQL,
    "train_test_text_overlap": TRAIN_TEST_TEXT_OVERLAP_SQL,
    "comments_csv_load": STAGED_COMMENTS_SQL,
}
