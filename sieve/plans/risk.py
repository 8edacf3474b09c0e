"""Heart-risk jobs: parse raw study cells, profile, clean, train a six-feature
logistic model on a keyed split and evaluate it on the holdout.

Every function takes the SparkSession and the folder holding the tables and
returns a DataFrame.
"""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sieve.functions.splits import keyed_split
from sieve.operators import evaluation, models, profile
from sieve.operators.cleaning import drop_null_rows
from sieve.operators.significance import logistic_significance
from sieve.session import scratch_path
from sieve.sources.heart import HEART_SCHEMA, heart_rejects, heart_typed
from sieve.sources.csv_io import read_csv_typed, stage_csv
from sieve.sources.tables import HEART_FIELDS, read_table

log = logging.getLogger(__name__)

# Model inputs in vector order, and the study's outcome column.
RISK_FEATURES = ["age", "Sex_male", "cigsPerDay", "totChol", "sysBP", "glucose"]
RISK_LABEL = "TenYearCHD"
RISK_SEED = 123
# The study job's optimiser budget.
RISK_MAX_ITER = 10


def parsed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """heart_records with the declared positional types applied."""
    return heart_typed(read_table(spark, tables_dir, "heart_records"))


def risk_frame(parsed: DataFrame) -> DataFrame:
    """Rename ``male`` to ``Sex_male`` and drop ``education`` (before null removal)."""
    return parsed.withColumnsRenamed({"male": "Sex_male"}).drop("education")


def clean_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed heart records, renamed and without education, with every incomplete row dropped."""
    return drop_null_rows(risk_frame(parsed_records(spark, tables_dir)))


def assembled(clean: DataFrame, key: str = "record_id") -> DataFrame:
    """The key, features vector (RISK_FEATURES order) and a double label."""
    assembler = VectorAssembler(inputCols=RISK_FEATURES, outputCol="features", handleInvalid="error")
    return assembler.transform(clean).select(
        key, "features", F.col(RISK_LABEL).cast("double").alias("label")
    )


def split_features(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Assembled clean heart records split by record_id (seed 123) into (train, test)."""
    return keyed_split(assembled(clean_records(spark, tables_dir)), "record_id", RISK_SEED)


@dataclass
class RiskReport:
    summary: DataFrame
    profile: DataFrame
    null_counts: DataFrame
    model: object


def run_risk_report(spark: SparkSession, tables_dir: str, max_iter: int = RISK_MAX_ITER) -> RiskReport:
    """The heart-risk job end to end.

    Parses with the declared positional types, profiles the table before and
    after null removal, reports nulls per column, drops rows with any null,
    splits by record_id (seed 123), fits unpenalised logistic regression and
    evaluates holdout accuracy and exact AUC of the margin.
    """
    frame = risk_frame(parsed_records(spark, tables_dir))
    clean = drop_null_rows(frame)
    shape = profile.table_shape(frame, "before").unionByName(profile.table_shape(clean, "after"))
    fields = [c for c in frame.columns if c != "record_id"]
    # The raw table is read twice: for all counts at once, and for the clean rows.
    counts = frame.agg(F.count(F.lit(1)).alias("rows"), *(F.count_if(F.col(c).isNull()).alias(c) for c in fields)).first().asDict()
    n_raw = counts.pop("rows")
    data = assembled(clean).checkpoint(eager=True)
    n_clean = data.count()
    for stage, n in (("before", n_raw), ("after", n_clean)):
        log.info("heart table %s: %d rows, %d columns (%s)", stage, n, len(frame.columns), profile.schema_string(frame))
    log.info("heart table nulls per column: %s", counts)

    train, test = keyed_split(data, "record_id", RISK_SEED)
    model = models.logistic(reg_param=0.0, max_iter=max_iter).fit(train)
    scored = model.transform(test).select(
        "label", "prediction", models.vector_slot("rawPrediction", 1).alias("margin")
    )
    acc = evaluation.accuracy(scored)
    auc = evaluation.exact_auc(scored, "margin", "label")
    # One-row results are combined with scalar subqueries, never a cross join.
    out = acc.select(
        F.lit(n_raw).cast("bigint").alias("n_raw"),
        F.lit(n_clean).cast("bigint").alias("n_clean"),
        train.select(F.count(F.lit(1))).scalar().alias("n_train"),
        F.col("n").alias("n_test"),
        F.col("accuracy"),
        auc.select("auc").scalar().alias("auc"),
    )
    return RiskReport(summary=out, profile=shape, null_counts=profile.null_counts(frame, fields), model=model)


def _train_side(spark: SparkSession, tables_dir: str) -> DataFrame:
    train, _ = split_features(spark, tables_dir)
    return train


def heart_typed_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw heart cells parsed with the declared positional schema; bad cells null."""
    return parsed_records(spark, tables_dir)


def heart_csv_typed_load(spark: SparkSession, tables_dir: str, landing_root: str | None = None) -> DataFrame:
    """Heart records staged as CSV and read back with the declared schema, bound by position.

    This is the study job's own load: Spark's CSV reader applies the declared
    types in permissive mode, so a cell that does not parse (``NA``, ``?``,
    ``20.0`` in an integer field) becomes null and the row stays.  Header names
    are ignored; fields bind by position.
    """
    raw = read_table(spark, tables_dir, "heart_records")
    folder = stage_csv(raw, landing_root or scratch_path(spark, "heart-landing"))
    declared = T.StructType([T.StructField("record_id", T.LongType()), *HEART_SCHEMA])
    return read_csv_typed(spark, folder, declared, multi_line=True)


def rename_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed heart records with ``male`` renamed to ``Sex_male`` in place."""
    return parsed_records(spark, tables_dir).withColumnsRenamed({"male": "Sex_male"})


def drop_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Renamed heart records without ``education``, which the model never uses."""
    return risk_frame(parsed_records(spark, tables_dir))


def filter_columns_equal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test records the study model classifies correctly (label equals prediction)."""
    scored = _report_model_scores(spark, tables_dir)
    return scored.where(F.col("label") == F.col("prediction")).select("record_id", "label", "prediction")


def heart_parse_rejects(spark: SparkSession, tables_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Cells present but unparsable under the declared type, written to a quarantine table.

    The rejects are written as Parquet to ``quarantine_path``, which must not
    exist yet (a fresh folder under the checkpoint root when not given), and
    the quarantined table is returned, so reviewers and this result read the
    same rows.
    """
    rejects = heart_rejects(read_table(spark, tables_dir, "heart_records"))
    path = quarantine_path or scratch_path(spark, "heart-rejects")
    rejects.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def table_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row and column counts and schema before and after null removal."""
    frame = risk_frame(parsed_records(spark, tables_dir))
    return profile.table_shape(frame, "before").unionByName(profile.table_shape(drop_null_rows(frame), "after"))


def null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls per field of the parsed heart table (after rename and drop), one pass."""
    frame = risk_frame(parsed_records(spark, tables_dir))
    return profile.null_counts(frame, [c for c in frame.columns if c != "record_id"])


def heart_null_pattern(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many records share each combination of missing fields."""
    return profile.null_pattern_counts(parsed_records(spark, tables_dir), [name for name, _ in HEART_FIELDS])


def heart_feature_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, sample standard deviation and range of every parsed field."""
    return profile.numeric_summary(parsed_records(spark, tables_dir), [name for name, _ in HEART_FIELDS])


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """record_id, the six inputs as one numeric vector (shown as an array) and label."""
    return assembled(clean_records(spark, tables_dir)).select(
        "record_id", vector_to_array(F.col("features")).alias("features"), "label"
    )


def _coefficients(spark: SparkSession, tables_dir: str, reg_param: float, max_iter: int, tol: float) -> DataFrame:
    model = models.logistic(reg_param=reg_param, max_iter=max_iter, tol=tol).fit(_train_side(spark, tables_dir))
    return models.coefficient_table(spark, model, RISK_FEATURES)


def logreg_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unpenalised logistic coefficients (raw units), trained to convergence."""
    return _coefficients(spark, tables_dir, 0.0, models.CONVERGED_MAX_ITER, models.CONVERGED_TOL)


def logreg_l2_fit(spark: SparkSession, tables_dir: str, reg_param: float = 0.1) -> DataFrame:
    """L2-penalised (on standardised weights) logistic coefficients in raw units."""
    return _coefficients(spark, tables_dir, reg_param, models.CONVERGED_MAX_ITER, models.CONVERGED_TOL)


def risk_logreg_10_iterations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The study job's preset: coefficients after at most ten L-BFGS iterations."""
    return _coefficients(spark, tables_dir, 0.0, RISK_MAX_ITER, 1e-6)


def _report_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    train, test = split_features(spark, tables_dir)
    model = models.logistic(reg_param=0.0, max_iter=RISK_MAX_ITER).fit(train)
    return model.transform(test)


def positive_probability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class-1 probability of each test record as a 32-bit float, without a Python UDF."""
    return _report_model_scores(spark, tables_dir).select("record_id", models.positive_probability().alias("proba"))


def calibration_deciles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted probability against observed outcome rate in ten bins (test side)."""
    scored = _report_model_scores(spark, tables_dir).select(
        "label", models.vector_slot("probability", 1).alias("prob")
    )
    return evaluation.calibration_bins(scored, "prob", "label", 10)


def risk_model_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """n_raw, n_clean, n_train, n_test, holdout accuracy and AUC of the study model."""
    return run_risk_report(spark, tables_dir).summary


def risk_factor_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features ranked by |coefficient x training standard deviation| of a converged model."""
    train_rows, _ = keyed_split(clean_records(spark, tables_dir), "record_id", RISK_SEED)
    train_rows = train_rows.checkpoint(eager=True)
    model = models.logistic(reg_param=0.0, max_iter=models.CONVERGED_MAX_ITER, tol=models.CONVERGED_TOL).fit(
        assembled(train_rows)
    )
    # Six numbers: the model and the per-feature deviations are driver-sized.
    stds = train_rows.agg(*[F.stddev_samp(F.col(c).cast("double")).alias(c) for c in RISK_FEATURES]).first()
    rows = []
    for name, w in zip(RISK_FEATURES, model.coefficients.toArray()):
        std = stds[name]
        rows.append((name, float(w), float(w) * float(std) if std is not None else None))
    ranked = sorted(rows, key=lambda r: (-abs(r[2]) if r[2] is not None else 0.0, r[0]))
    out = [(n, w, s, math.exp(w), i) for i, (n, w, s) in enumerate(ranked, start=1)]
    return spark.createDataFrame(
        out, "feature string, coefficient double, std_coefficient double, odds_ratio double, rank int"
    )


def risk_factor_significance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which factors matter for heart disease when all are taken together.

    Coefficient (per raw unit), standard error, z and p-value of every factor that is left
    after cleaning; null where the records allow no finite estimate.
    """
    clean = clean_records(spark, tables_dir).checkpoint(eager=True)
    factors = [c for c in clean.columns if c not in ("record_id", RISK_LABEL)]
    found = logistic_significance(clean, factors, RISK_LABEL)
    rows = [(term, *found.get(term, (None,) * 4)) for term in ("intercept", *factors)]
    return spark.createDataFrame(rows, "term string, coefficient double, std_error double, z double, p_value double")


# ---------------------------------------------------------------- reference SQL
# DuckDB statements of what the exactly-defined heart queries return, over a
# view named heart_records.  Tests compare the Spark jobs with them.


def _parsed_cell_sql(name: str, type_name: str) -> str:
    if type_name == "int":
        return f"CASE WHEN regexp_full_match({name}, '[+-]?[0-9]+') THEN TRY_CAST({name} AS INTEGER) END"
    return f"CASE WHEN regexp_full_match({name}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST({name} AS DOUBLE) END"


HEART_TYPED_SQL = (
    "SELECT record_id, "
    + ", ".join(f"{_parsed_cell_sql(name, t)} AS {name}" for name, t in HEART_FIELDS)
    + " FROM heart_records"
)

HEART_NULL_COUNTS_SQL = (
    f"WITH p AS ({HEART_TYPED_SQL}) SELECT "
    + ", ".join(
        f"count(*) FILTER (WHERE {name} IS NULL) AS {'Sex_male' if name == 'male' else name}"
        for name, _ in HEART_FIELDS
        if name != "education"
    )
    + " FROM p"
)

HEART_NULL_PATTERN_SQL = (
    f"WITH p AS ({HEART_TYPED_SQL}), q AS (SELECT concat_ws(',', "
    + ", ".join(f"CASE WHEN {name} IS NULL THEN '{name}' END" for name, _ in HEART_FIELDS)
    + ") AS pattern, ("
    + " + ".join(f"({name} IS NULL)::INTEGER" for name, _ in HEART_FIELDS)
    + ")::INTEGER AS n_fields FROM p) SELECT pattern, n_fields, count(*) AS n FROM q GROUP BY pattern, n_fields"
)

HEART_FEATURE_SUMMARY_SQL = f"WITH p AS ({HEART_TYPED_SQL}) " + " UNION ALL ".join(
    f"SELECT '{name}' AS field, count({name}) AS n_nonnull, avg({name}::DOUBLE) AS mean, "
    f"stddev_samp({name}::DOUBLE) AS stddev, min({name})::DOUBLE AS min, max({name})::DOUBLE AS max FROM p"
    for name, _ in HEART_FIELDS
)

HEART_PARSE_REJECTS_SQL = " UNION ALL ".join(
    f"SELECT record_id, '{name}' AS field, {name} AS raw_value FROM heart_records "
    f"WHERE {name} IS NOT NULL AND {name} NOT IN ('NA', '') AND ({_parsed_cell_sql(name, t)}) IS NULL"
    for name, t in HEART_FIELDS
)

_RISK_COLUMNS = ["record_id", "male AS Sex_male"] + [name for name, _ in HEART_FIELDS if name not in ("male", "education")]

RISK_CLEAN_SQL = (
    f"WITH p AS ({HEART_TYPED_SQL}) SELECT {', '.join(_RISK_COLUMNS)} FROM p WHERE "
    + " AND ".join(f"{name} IS NOT NULL" for name, _ in HEART_FIELDS if name != "education")
)

ASSEMBLE_FEATURES_SQL = (
    f"WITH c AS ({RISK_CLEAN_SQL}) SELECT record_id, "
    "[age::DOUBLE, Sex_male::DOUBLE, cigsPerDay::DOUBLE, totChol::DOUBLE, sysBP, glucose::DOUBLE] AS features, "
    "TenYearCHD::DOUBLE AS label FROM c"
)

_RISK_SCHEMA = ", ".join(
    ["record_id:bigint", "Sex_male:int"]
    + [f"{name}:{t}" for name, t in HEART_FIELDS if name not in ("male", "education")]
)

TABLE_PROFILE_SQL = (
    f"SELECT 'before' AS stage, count(*) AS n_rows, 16 AS n_columns, '{_RISK_SCHEMA}' AS schema FROM heart_records "
    f"UNION ALL SELECT 'after', count(*), 16, '{_RISK_SCHEMA}' FROM ({RISK_CLEAN_SQL})"
)

RENAMED_SQL = f"SELECT * RENAME (male AS Sex_male) FROM ({HEART_TYPED_SQL})"
DROPPED_SQL = f"SELECT * EXCLUDE (education) FROM ({RENAMED_SQL})"

REFERENCE_SQL = {
    "rename_column": RENAMED_SQL,
    "drop_column": DROPPED_SQL,
    "heart_typed_load": HEART_TYPED_SQL,
    "null_counts": HEART_NULL_COUNTS_SQL,
    "heart_null_pattern": HEART_NULL_PATTERN_SQL,
    "heart_feature_summary": HEART_FEATURE_SUMMARY_SQL,
    "heart_parse_rejects": HEART_PARSE_REJECTS_SQL,
    "assemble_features": ASSEMBLE_FEATURES_SQL,
    "table_profile": TABLE_PROFILE_SQL,
}
