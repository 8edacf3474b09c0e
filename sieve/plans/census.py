"""Census income jobs: stage and read the raw CSV, clean, index categories,
split by key, train logistic regression, a decision tree or a random forest as
one scoring chain, and evaluate on the holdout.

Cleaning and indexing rules: labels must equal one of the two
valid values exactly, cells equal to ``'?'`` become null, rows with any null
go, and category dictionaries are fitted on all cleaned rows before the split.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sieve.functions.splits import keyed_split, split_bucket
from sieve.operators import evaluation, models, profile
from sieve.operators.cleaning import drop_null_rows, filter_labels, sentinel_to_null
from sieve.session import scratch_path
from sieve.sources.csv_io import read_csv_inferred, read_csv_typed, stage_csv
from sieve.sources.tables import CENSUS_CATEGORIES, CENSUS_NUMBERS, CENSUS_RECORDS_SCHEMA, read_table

# The two valid income labels, leading space included, as in the source CSV.
INCOME_VALUES = [" <=50K", " >50K"]
HIGH_INCOME = " >50K"
# Whole-cell missing marker of the source data; ' ?' (with a space) is a category.
MISSING_SENTINELS = ["?"]
STRICT_SENTINELS = ["?", " ?"]
CENSUS_SEED = 1234

FEATURE_NAMES = CENSUS_CATEGORIES + CENSUS_NUMBERS
INDEX_COLUMNS = [f"{c}_index" for c in CENSUS_CATEGORIES]
ASSEMBLED_INPUTS = INDEX_COLUMNS + CENSUS_NUMBERS


# ---------------------------------------------------------------- loading


def raw_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """census_records with its declared schema."""
    return read_table(spark, tables_dir, "census_records")


def stage_census(spark: SparkSession, tables_dir: str, landing_root: str | None = None) -> str:
    """Write census_records as a fresh CSV copy; returns the staged folder."""
    root = landing_root or scratch_path(spark, "census-landing")
    return stage_csv(raw_records(spark, tables_dir), root)


def read_staged_inferred(spark: SparkSession, folder: str) -> DataFrame:
    """A staged census folder read with header and inferred types; the key stays a long."""
    df = read_csv_inferred(spark, folder)
    return df.withColumn("row_id", F.col("row_id").cast("bigint"))


def clean(df: DataFrame, sentinels: list[str] = MISSING_SENTINELS) -> DataFrame:
    """Valid labels only, sentinel cells nulled, rows with any null dropped."""
    return drop_null_rows(sentinel_to_null(filter_labels(df, "income", INCOME_VALUES), sentinels))


# ---------------------------------------------------------------- preparing


@dataclass
class Prepared:
    clean: DataFrame
    categories: StringIndexerModel
    label: StringIndexerModel
    train: DataFrame
    test: DataFrame


def prepare(
    spark: SparkSession,
    tables_dir: str,
    from_csv: bool = True,
    staged_folder: str | None = None,
    train_only_dictionaries: bool = False,
    positive_label: str | None = None,
) -> Prepared:
    """Clean rows, fit all nine dictionaries in one pass, split by row_id.

    The census file is read as CSV with inferred types: from ``staged_folder``
    when ingestion has already staged it, otherwise from a fresh staged copy of
    census_records.  ``from_csv=False`` reads the Parquet table directly.

    By default the dictionaries are fitted on all cleaned rows before the split,
    as the census job does (holdout frequencies leak into the ranking, and no
    value is unseen).  ``train_only_dictionaries`` fits them on the training
    side and sends values unseen there to one extra index.

    The label dictionary makes the rarer income class 1; ``positive_label``
    names the class to encode as 1 instead.
    """
    if not from_csv:
        source = raw_records(spark, tables_dir)
    else:
        source = read_staged_inferred(spark, staged_folder or stage_census(spark, tables_dir))
    # The cleaned rows feed the dictionary fit, the split and the counts:
    # checkpoint once so the CSV is parsed once and lineage stays short.
    cleaned = clean(source).checkpoint(eager=True)
    return with_dictionaries(cleaned, *keyed_split(cleaned, "row_id", CENSUS_SEED), train_only_dictionaries, positive_label)


def with_dictionaries(
    cleaned: DataFrame,
    train: DataFrame,
    test: DataFrame,
    train_only_dictionaries: bool = False,
    positive_label: str | None = None,
) -> Prepared:
    """Cleaned rows and their two sides with the nine dictionaries fitted; see prepare()."""
    invalid = "keep" if train_only_dictionaries else "error"
    fitted = StringIndexer(
        inputCols=CENSUS_CATEGORIES + ["income"],
        outputCols=INDEX_COLUMNS + ["label"],
        stringOrderType="frequencyDesc",
        handleInvalid=invalid,
    ).fit(train if train_only_dictionaries else cleaned)
    labels = fitted.labelsArray
    categories = StringIndexerModel.from_arrays_of_labels(
        labels[: len(CENSUS_CATEGORIES)], inputCols=CENSUS_CATEGORIES, outputCols=INDEX_COLUMNS, handleInvalid=invalid
    )
    income_order = list(labels[-1])
    if positive_label is not None:
        income_order = [v for v in INCOME_VALUES if v != positive_label] + [positive_label]
    label = StringIndexerModel.from_arrays_of_labels(
        [income_order], inputCols=["income"], outputCols=["label"], handleInvalid="error"
    )
    return Prepared(cleaned, categories, label, train, test)


def chain(prepared: Prepared, classifier) -> PipelineModel:
    """Fit the scoring chain: dictionaries, assembler, label dictionary, classifier."""
    assembler = VectorAssembler(inputCols=ASSEMBLED_INPUTS, outputCol="features", handleInvalid="error")
    return Pipeline(stages=[prepared.categories, assembler, prepared.label, classifier]).fit(prepared.train)


def classifier_for(model: str, seed: int = CENSUS_SEED):
    if model == "logistic":
        return models.logistic(reg_param=0.0, max_iter=models.DEFAULT_MAX_ITER)
    if model == "tree":
        return models.decision_tree(seed=seed)
    if model == "forest":
        return models.random_forest(seed=seed)
    raise ValueError(f"unknown census model {model!r}")


def scored_test(prepared: Prepared, fitted: PipelineModel, key: str = "row_id") -> DataFrame:
    """Test rows with label, prediction, class-1 raw score and class-1 probability."""
    return fitted.transform(prepared.test).select(
        key,
        "label",
        "prediction",
        models.vector_slot("rawPrediction", 1).alias("raw1"),
        models.vector_slot("probability", 1).alias("prob1"),
    )


def _count(df: DataFrame):
    return df.select(F.count(F.lit(1))).scalar()


def model_report(prepared: Prepared, model: str, seed: int = CENSUS_SEED) -> DataFrame:
    """One row: model, n_clean, n_train, n_test, accuracy, auc_raw, auc.

    auc ranks test rows by the model's own score: the margin for logistic
    regression, the summed leaf shares for the forest (both rawPrediction[1],
    which never saturates), and the leaf's positive share for the tree; the
    tree's auc_raw ranks by the leaf's positive count (its rawPrediction[1]).
    """
    fitted = chain(prepared, classifier_for(model, seed))
    scored = scored_test(prepared, fitted).checkpoint(eager=True)
    acc = evaluation.accuracy(scored)
    auc_raw = evaluation.exact_auc(scored, "raw1", "label").select("auc").scalar()
    auc = auc_raw
    if model == "tree":
        auc = evaluation.exact_auc(scored, "prob1", "label").select("auc").scalar()
    return acc.select(
        F.lit(model).alias("model"),
        _count(prepared.clean).alias("n_clean"),
        _count(prepared.train).alias("n_train"),
        F.col("n").alias("n_test"),
        F.col("accuracy"),
        auc_raw.alias("auc_raw"),
        auc.alias("auc"),
    )


# ---------------------------------------------------------------- reports


def census_logreg_report(spark: SparkSession, tables_dir: str, staged_folder: str | None = None) -> DataFrame:
    """Logistic regression: holdout accuracy and exact AUC of the margin."""
    return model_report(prepare(spark, tables_dir, staged_folder=staged_folder), "logistic").drop("auc_raw")


def census_tree_report(spark: SparkSession, tables_dir: str, staged_folder: str | None = None) -> DataFrame:
    """Decision tree: accuracy, AUC by leaf positive count (auc_raw) and by leaf share (auc)."""
    return model_report(prepare(spark, tables_dir, staged_folder=staged_folder), "tree")


def census_forest_report(
    spark: SparkSession, tables_dir: str, seed: int = CENSUS_SEED, staged_folder: str | None = None
) -> DataFrame:
    """Ten-tree forest: accuracy and exact AUC of the summed leaf shares."""
    return model_report(prepare(spark, tables_dir, staged_folder=staged_folder), "forest", seed).drop("auc_raw")


def census_model_comparison(spark: SparkSession, tables_dir: str, staged_folder: str | None = None) -> DataFrame:
    """The three models side by side on the same cleaned rows and split."""
    prepared = prepare(spark, tables_dir, staged_folder=staged_folder)
    names = ("logistic", "tree", "forest")
    # The three fits are independent Spark jobs over the same checkpointed rows:
    # run them concurrently so the cluster stays busy.
    with ThreadPoolExecutor(max_workers=len(names)) as pool:
        reports = list(pool.map(lambda m: model_report(prepared, m), names))
    reports = [r.select("model", "n_train", "n_test", "accuracy", "auc") for r in reports]
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def chain_fit_predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the chain on the training side and batch-score every test row."""
    prepared = prepare(spark, tables_dir, from_csv=False)
    fitted = chain(prepared, classifier_for("logistic"))
    return fitted.transform(prepared.test).select(
        "row_id",
        "label",
        models.vector_slot("rawPrediction", 1).alias("margin"),
        models.vector_slot("probability", 1).alias("probability"),
        "prediction",
    )


def model_save_reload(spark: SparkSession, tables_dir: str, model_root: str | None = None) -> DataFrame:
    """Save the fitted chain, load it back without refitting, and score with both.

    The model is written to a fresh folder below ``model_root`` (the checkpoint
    root by default); the folder alone suffices to score.
    """
    prepared = prepare(spark, tables_dir, from_csv=False)
    fitted = chain(prepared, classifier_for("logistic"))
    folder = f"{(model_root or scratch_path(spark, 'census-model')).rstrip('/')}/chain-{uuid.uuid4().hex[:12]}"
    fitted.write().save(folder)
    reloaded = PipelineModel.load(folder)
    added = ["features", "rawPrediction", "probability", "prediction", "label"] + INDEX_COLUMNS
    # Score with one model, keep its probability, then score the same rows with
    # the other: a chain of narrow transforms instead of a join on row_id.
    before = fitted.transform(prepared.test).select(
        *prepared.test.columns, models.vector_slot("probability", 1).alias("probability_before")
    )
    after = reloaded.transform(before).drop(*[c for c in added if c != "probability"])
    return after.select("row_id", "probability_before", models.vector_slot("probability", 1).alias("probability_after"))


DEFAULT_THRESHOLDS = (0.3, 0.4, 0.5, 0.6, 0.7)


def census_threshold_sweep(spark: SparkSession, tables_dir: str, thresholds=DEFAULT_THRESHOLDS) -> DataFrame:
    """Holdout precision, recall and F1 of the logistic chain at several probability cut-offs.

    Predicting high income is a trade-off between missed and false positives;
    the sweep shows how far the default 0.5 cut-off is from other choices.
    """
    prepared = prepare(spark, tables_dir, from_csv=False)
    scored = scored_test(prepared, chain(prepared, classifier_for("logistic"))).checkpoint(eager=True)
    return evaluation.threshold_metrics(scored, "prob1", "label", thresholds)


def census_calibration(spark: SparkSession, tables_dir: str, n_bins: int = 10) -> DataFrame:
    """Holdout calibration of the logistic chain: mean predicted probability
    against the observed high-income rate in equal-width probability bins."""
    prepared = prepare(spark, tables_dir, from_csv=False)
    scored = scored_test(prepared, chain(prepared, classifier_for("logistic")))
    return evaluation.calibration_bins(scored, "prob1", "label", n_bins)


GROUP_COLUMNS = ["sex", "race"]


def census_error_by_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout accuracy and predicted versus actual high-income rate of the logistic
    chain per value of sex and race, to spot uneven errors across groups."""
    prepared = prepare(spark, tables_dir, from_csv=False)
    fitted = chain(prepared, classifier_for("logistic"))
    scored = fitted.transform(prepared.test).select("label", "prediction", *GROUP_COLUMNS)
    cells = _cells(scored, GROUP_COLUMNS).drop(*GROUP_COLUMNS)
    return cells.groupBy(F.col("column").alias("attribute"), "value").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("accuracy"),
        F.avg(F.col("prediction")).alias("predicted_rate"),
        F.avg(F.col("label")).alias("actual_rate"),
    )


# ---------------------------------------------------------------- trees


def _fit_tree(spark: SparkSession, tables_dir: str):
    prepared = prepare(spark, tables_dir, from_csv=False)
    fitted = chain(prepared, classifier_for("tree"))
    return prepared, fitted.stages[-1]


def _node_rows(spark: SparkSession, tree) -> list[dict]:
    """Tree nodes with depth, from the saved model (at most 2^(maxDepth+1) - 1 rows)."""
    nodes = {r["id"]: r.asDict(recursive=True) for r in models.tree_nodes(spark, tree).collect()}
    depth = {0: 0}
    for node_id in sorted(nodes):
        node = nodes[node_id]
        for child in (node["leftChild"], node["rightChild"]):
            if child is not None and child >= 0:
                depth[child] = depth[node_id] + 1
    for node_id, node in nodes.items():
        node["depth"] = depth[node_id]
    return [nodes[i] for i in sorted(nodes)]


def decision_tree_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leaves of the depth-5 Gini tree with the training rows and positives reaching each."""
    _, tree = _fit_tree(spark, tables_dir)
    rows = []
    for node in _node_rows(spark, tree):
        if node["leftChild"] >= 0:
            continue
        stats = node["impurityStats"]
        n_rows = int(round(sum(stats)))
        n_pos = int(round(stats[1])) if len(stats) > 1 else 0
        rows.append((int(node["id"]), int(node["depth"]), n_rows, n_pos, 1.0 if 2 * n_pos > n_rows else 0.0))
    return spark.createDataFrame(rows, "leaf int, depth int, n_rows bigint, n_pos bigint, prediction double")


def tree_structure_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every node of the census tree: split feature, threshold or category set, counts."""
    prepared, tree = _fit_tree(spark, tables_dir)
    labels = prepared.categories.labelsArray
    rows = []
    for node in _node_rows(spark, tree):
        is_leaf = node["leftChild"] < 0
        split = node["split"] or {}
        feature = threshold = categories = kind = None
        if not is_leaf:
            idx = int(split["featureIndex"])
            feature = FEATURE_NAMES[idx]
            if split["numCategories"] >= 0 and idx < len(CENSUS_CATEGORIES):
                kind = "categorical"
                categories = sorted(labels[idx][int(v)] for v in split["leftCategoriesOrThreshold"])
            else:
                kind = "continuous"
                threshold = float(split["leftCategoriesOrThreshold"][0])
        stats = node["impurityStats"]
        rows.append(
            (
                int(node["id"]),
                int(node["depth"]),
                is_leaf,
                feature,
                kind,
                threshold,
                categories,
                int(round(sum(stats))),
                int(round(stats[1])) if len(stats) > 1 else 0,
                float(node["impurity"]),
                float(node["gain"]) if not is_leaf else None,
                float(node["prediction"]),
                None if is_leaf else int(node["leftChild"]),
                None if is_leaf else int(node["rightChild"]),
            )
        )
    return spark.createDataFrame(
        rows,
        "node_id int, depth int, is_leaf boolean, feature string, split_kind string, threshold double, "
        "left_categories array<string>, n_rows bigint, n_pos bigint, impurity double, gain double, "
        "prediction double, left_child int, right_child int",
    )


def random_forest_fit(spark: SparkSession, tables_dir: str, seed: int = CENSUS_SEED) -> DataFrame:
    """Per tree of the seeded ten-tree forest: depth, leaves and nodes."""
    fitted = chain(prepare(spark, tables_dir, from_csv=False), classifier_for("forest", seed))
    return models.forest_tree_table(spark, fitted.stages[-1])


def forest_feature_importance(spark: SparkSession, tables_dir: str, seed: int = CENSUS_SEED) -> DataFrame:
    """The fourteen features ranked by mean normalised Gini importance in the forest."""
    fitted = chain(prepare(spark, tables_dir, from_csv=False), classifier_for("forest", seed))
    return models.feature_importance_table(spark, fitted.stages[-1], FEATURE_NAMES)


# ---------------------------------------------------------------- dictionaries


def _dictionary(counts: DataFrame, count_col: str) -> DataFrame:
    """Number values per column by descending count, ties by ascending value."""
    w = Window.partitionBy("column").orderBy(F.col(count_col).desc(), F.col("value").asc())
    return counts.withColumn("idx", (F.row_number().over(w) - 1).cast("int"))


def _cells(df: DataFrame, columns: list[str]) -> DataFrame:
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in columns]))
    return df.select("*", pairs.alias("_p")).select("*", "_p.column", "_p.value").drop("_p")


def index_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-column category dictionaries over all cleaned rows (column, value, n, idx)."""
    cleaned = clean(raw_records(spark, tables_dir))
    counts = _cells(cleaned.select(*CENSUS_CATEGORIES), CENSUS_CATEGORIES).groupBy("column", "value").agg(
        F.count(F.lit(1)).alias("n")
    )
    return _dictionary(counts, "n").select("column", "value", "n", "idx")


def index_label(spark: SparkSession, tables_dir: str, positive_label: str | None = None) -> DataFrame:
    """Label dictionary: the more frequent value gets 0, so the rarer class is 1."""
    counts = clean(raw_records(spark, tables_dir)).groupBy(F.col("income").alias("value")).agg(
        F.count(F.lit(1)).alias("n")
    )
    if positive_label is not None:
        return counts.select("value", "n", F.when(F.col("value") == positive_label, 1.0).otherwise(0.0).alias("idx"))
    # Two rows at most: the label dictionary is tiny.
    w = Window.orderBy(F.col("n").desc(), F.col("value").asc())
    return counts.select("value", "n", (F.row_number().over(w) - 1).cast("double").alias("idx"))


def census_train_only_indexing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dictionaries fitted on the training side; test-only values share one extra index."""
    cleaned = clean(raw_records(spark, tables_dir))
    side = split_bucket(F.col("row_id"), CENSUS_SEED) < 80
    cells = _cells(cleaned.select(side.alias("is_train"), *CENSUS_CATEGORIES), CENSUS_CATEGORIES)
    counts = cells.groupBy("column", "value").agg(
        F.count_if(F.col("is_train")).alias("n_train"), F.count_if(~F.col("is_train")).alias("n_test")
    )
    seen = _dictionary(counts.where(F.col("n_train") > 0), "n_train")
    n_seen = seen.groupBy("column").agg(F.count(F.lit(1)).cast("int").alias("n_seen"))
    # One row per category column: a broadcast of known, tiny size.
    unseen = counts.where(F.col("n_train") == 0).join(F.broadcast(n_seen), "column", "left").select(
        "column", "value", "n_train", "n_test", F.coalesce(F.col("n_seen"), F.lit(0)).alias("idx")
    )
    return seen.select("column", "value", "idx", "n_train", "n_test").unionByName(
        unseen.select("column", "value", "idx", "n_train", "n_test")
    )


# ---------------------------------------------------------------- cleaning and profiles


def keyed_train_test_split(spark: SparkSession, tables_dir: str, seed: int = CENSUS_SEED) -> DataFrame:
    """Train/test side of every census row from its row_id and a seed (no shuffle)."""
    bucket = split_bucket(F.col("row_id"), seed)
    return raw_records(spark, tables_dir).select(
        "row_id", bucket.alias("bucket"), F.when(bucket < 80, "train").otherwise("test").alias("side")
    )


def select_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The census columns the models consume: row_id, the fourteen inputs and the label.

    Only these columns are read from the scan.
    """
    return raw_records(spark, tables_dir).select("row_id", *FEATURE_NAMES, "income")


def derive_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Census rows with a derived ``high_income`` flag (1 for ' >50K', 0 for ' <=50K', else null)."""
    income = F.col("income")
    flag = F.when(income == HIGH_INCOME, 1).when(income == INCOME_VALUES[0], 0)
    return raw_records(spark, tables_dir).withColumns({"high_income": flag.cast("int")})


def filter_valid_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Census rows whose income is exactly ' <=50K' or ' >50K'."""
    return filter_labels(raw_records(spark, tables_dir), "income", INCOME_VALUES)


def sentinel_to_null_query(spark: SparkSession, tables_dir: str, sentinels: list[str] = MISSING_SENTINELS) -> DataFrame:
    """Census rows with string cells equal to a marker (default '?') nulled."""
    return sentinel_to_null(raw_records(spark, tables_dir), sentinels)


def drop_null_rows_query(spark: SparkSession, tables_dir: str, subset: list[str] | None = None) -> DataFrame:
    """Census rows with no null in any (or any listed) column; markers are values here."""
    return drop_null_rows(raw_records(spark, tables_dir), subset)


def census_strict_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaning that also treats the space-prefixed marker ' ?' as missing."""
    return clean(raw_records(spark, tables_dir), STRICT_SENTINELS)


def census_category_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Value counts of every category column and the label, sentinels and nulls included."""
    return profile.value_counts(raw_records(spark, tables_dir), CENSUS_CATEGORIES + ["income"])


def census_income_by_education(spark: SparkSession, tables_dir: str) -> DataFrame:
    """High-income rate per education value among rows with a valid label; nulls and markers are groups."""
    rows = filter_labels(raw_records(spark, tables_dir), "income", INCOME_VALUES)
    return rows.groupBy("education").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("income") == HIGH_INCOME).alias("n_high")
    ).select("education", "n", "n_high", F.try_divide(F.col("n_high"), F.col("n")).cast("double").alias("high_rate"))


def census_content_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of records equal in every column but row_id (nulls equal to nulls).

    Repeated rows are found by a hash first, so only they are grouped with their ids.
    The id list of a group is the requested output; its size is that of the group.
    """
    df = raw_records(spark, tables_dir)
    content = [c for c in df.columns if c != "row_id"]
    hashed = df.withColumn("_content", F.xxhash64(*content))
    repeated = hashed.groupBy("_content").agg(F.count("*").alias("n")).where("n > 1").select("_content")
    return (
        hashed.join(repeated, "_content", "left_semi")
        .groupBy(*content)
        .agg(
            F.min("row_id").alias("first_row_id"),
            F.count(F.lit(1)).alias("n_rows"),
            F.sort_array(F.collect_list("row_id")).alias("row_ids"),
        )
        .where(F.col("n_rows") >= 2)
        .select("first_row_id", "n_rows", "row_ids")
    )


def preview_rows(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The n records with the smallest row_id (a per-partition top-n, then a merge)."""
    return raw_records(spark, tables_dir).orderBy("row_id").limit(n)


def stage_dataset(spark: SparkSession, tables_dir: str, landing_root: str | None = None) -> DataFrame:
    """Stage census_records as a fresh CSV folder and read it back with the census types."""
    folder = stage_census(spark, tables_dir, landing_root)
    back = read_csv_typed(spark, folder, CENSUS_RECORDS_SCHEMA, multi_line=True)
    expected = _count(raw_records(spark, tables_dir))
    got = back.select(F.count(F.lit(1)).alias("n"))
    check = got.select((F.col("n") == expected).alias("ok")).first()
    if not check["ok"]:
        raise RuntimeError(f"staged copy at {folder} has a different row count from census_records")
    return back


def census_inferred_load(spark: SparkSession, tables_dir: str, landing_root: str | None = None) -> DataFrame:
    """A staged census folder read with header and inferred types."""
    return read_staged_inferred(spark, stage_census(spark, tables_dir, landing_root))


# ---------------------------------------------------------------- reference SQL
# DuckDB statements of what the exactly-defined census queries return, over a
# view named census_records.  Tests compare the Spark jobs with them.

_ALL_COLUMNS = [f.name for f in CENSUS_RECORDS_SCHEMA.fields]
_STRING_COLUMNS = CENSUS_CATEGORIES + ["income"]


def _nulled_sql(sentinels: list[str]) -> str:
    listed = ", ".join("'" + v + "'" for v in sentinels)
    cols = [f"CASE WHEN {c} IN ({listed}) THEN NULL ELSE {c} END AS {c}" if c in _STRING_COLUMNS else c for c in _ALL_COLUMNS]
    return f"SELECT {', '.join(cols)} FROM census_records"


VALID_LABEL_ROWS_SQL = "SELECT * FROM census_records WHERE income IN (' <=50K', ' >50K')"
SENTINEL_NULLED_SQL = _nulled_sql(MISSING_SENTINELS)
COMPLETE_ROWS_SQL = "SELECT * FROM census_records WHERE " + " AND ".join(f"{c} IS NOT NULL" for c in _ALL_COLUMNS)


def _clean_sql(sentinels: list[str]) -> str:
    return (
        f"SELECT * FROM ({_nulled_sql(sentinels)}) WHERE income IN (' <=50K', ' >50K') AND "
        + " AND ".join(f"{c} IS NOT NULL" for c in _ALL_COLUMNS)
    )


CLEAN_ROWS_SQL = _clean_sql(MISSING_SENTINELS)
STRICT_CLEAN_ROWS_SQL = _clean_sql(STRICT_SENTINELS)

CATEGORY_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", {c} AS value, count(*) AS n, count(*) / (SELECT count(*) FROM census_records)::DOUBLE AS share "
    f"FROM census_records GROUP BY {c}"
    for c in _STRING_COLUMNS
)

INCOME_BY_EDUCATION_SQL = (
    "SELECT education, count(*) AS n, count(*) FILTER (WHERE income = ' >50K') AS n_high, "
    "(count(*) FILTER (WHERE income = ' >50K')) / count(*)::DOUBLE AS high_rate "
    "FROM census_records WHERE income IN (' <=50K', ' >50K') GROUP BY education"
)

CONTENT_DUPLICATES_SQL = (
    "SELECT min(row_id) AS first_row_id, count(*) AS n_rows, list_sort(list(row_id)) AS row_ids FROM census_records "
    "GROUP BY " + ", ".join(c for c in _ALL_COLUMNS if c != "row_id") + " HAVING count(*) >= 2"
)

PREVIEW_ROWS_SQL = "SELECT * FROM census_records ORDER BY row_id LIMIT 20"

SPLIT_BUCKET_SQL = "(CAST('0x' || substr(md5('{seed}:' || CAST(row_id AS VARCHAR)), 1, 8) AS BIGINT) % 100)::INTEGER"

KEYED_SPLIT_SQL = (
    f"SELECT row_id, {SPLIT_BUCKET_SQL.format(seed=CENSUS_SEED)} AS bucket, "
    f"CASE WHEN {SPLIT_BUCKET_SQL.format(seed=CENSUS_SEED)} < 80 THEN 'train' ELSE 'test' END AS side FROM census_records"
)

INDEX_CATEGORIES_SQL = (
    f"WITH c AS ({CLEAN_ROWS_SQL}), v AS ("
    + " UNION ALL ".join(f"SELECT '{c}' AS \"column\", {c} AS value FROM c" for c in CENSUS_CATEGORIES)
    + "), n AS (SELECT \"column\", value, count(*) AS n FROM v GROUP BY \"column\", value) "
    "SELECT \"column\", value, n, (row_number() OVER (PARTITION BY \"column\" ORDER BY n DESC, value) - 1)::INTEGER AS idx FROM n"
)

INDEX_LABEL_SQL = (
    f"WITH c AS ({CLEAN_ROWS_SQL}), n AS (SELECT income AS value, count(*) AS n FROM c GROUP BY income) "
    "SELECT value, n, (row_number() OVER (ORDER BY n DESC, value) - 1)::DOUBLE AS idx FROM n"
)

TRAIN_ONLY_INDEXING_SQL = (
    f"WITH c AS (SELECT *, {SPLIT_BUCKET_SQL.format(seed=CENSUS_SEED)} < 80 AS is_train FROM ({CLEAN_ROWS_SQL})), v AS ("
    + " UNION ALL ".join(f"SELECT '{c}' AS \"column\", {c} AS value, is_train FROM c" for c in CENSUS_CATEGORIES)
    + "), n AS (SELECT \"column\", value, count(*) FILTER (WHERE is_train) AS n_train, "
    "count(*) FILTER (WHERE NOT is_train) AS n_test FROM v GROUP BY \"column\", value), "
    "seen AS (SELECT \"column\", value, n_train, n_test, "
    "(row_number() OVER (PARTITION BY \"column\" ORDER BY n_train DESC, value) - 1)::INTEGER AS idx FROM n WHERE n_train > 0), "
    "k AS (SELECT \"column\", count(*)::INTEGER AS n_seen FROM seen GROUP BY \"column\") "
    "SELECT \"column\", value, idx, n_train, n_test FROM seen UNION ALL "
    "SELECT n.\"column\", n.value, coalesce(k.n_seen, 0) AS idx, n.n_train, n.n_test FROM n LEFT JOIN k USING (\"column\") "
    "WHERE n.n_train = 0"
)

SELECTED_COLUMNS_SQL = f"SELECT row_id, {', '.join(FEATURE_NAMES)}, income FROM census_records"
HIGH_INCOME_FLAG_SQL = (
    "SELECT *, CASE WHEN income = ' >50K' THEN 1 WHEN income = ' <=50K' THEN 0 END::INTEGER AS high_income "
    "FROM census_records"
)

# A staged copy read back must equal the table.
STAGED_CENSUS_SQL = "SELECT * FROM census_records"

REFERENCE_SQL = {
    "select_columns": SELECTED_COLUMNS_SQL,
    "derive_column": HIGH_INCOME_FLAG_SQL,
    "filter_valid_labels": VALID_LABEL_ROWS_SQL,
    "sentinel_to_null": SENTINEL_NULLED_SQL,
    "drop_null_rows": COMPLETE_ROWS_SQL,
    "census_strict_clean": STRICT_CLEAN_ROWS_SQL,
    "census_category_profile": CATEGORY_PROFILE_SQL,
    "census_income_by_education": INCOME_BY_EDUCATION_SQL,
    "census_content_duplicates": CONTENT_DUPLICATES_SQL,
    "preview_rows": PREVIEW_ROWS_SQL,
    "keyed_train_test_split": KEYED_SPLIT_SQL,
    "index_categories": INDEX_CATEGORIES_SQL,
    "index_label": INDEX_LABEL_SQL,
    "census_train_only_indexing": TRAIN_ONLY_INDEXING_SQL,
    "stage_dataset": STAGED_CENSUS_SQL,
    "census_inferred_load": STAGED_CENSUS_SQL,
}
