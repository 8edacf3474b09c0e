"""Heart risk for every patient record, and the choice of the factors that the risk model needs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sieve.functions.splits import keyed_split
from sieve.operators import evaluation
from sieve.operators.significance import estimable, logistic_significance
from sieve.plans import risk


def margin(weights: Mapping[str, float]) -> Column:
    """Log odds by coefficients in raw units; null where a field is null."""
    return sum((F.lit(float(w)) * F.col(c) for c, w in weights.items() if c != "intercept"), F.lit(float(weights["intercept"])))


def patient_risk_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten-year risk of every record whose six model inputs are known; else the names of those missing.

    The outcome and the other fields don't matter, so records that training leaves out get
    their risk, too.  Nothing is imputed.
    """
    weights = {r["term"]: r["coefficient"] for r in risk.logreg_fit(spark, tables_dir).collect()}
    gaps = F.array_compact(F.array(*(F.when(F.col(c).isNull(), F.lit(c)) for c in risk.RISK_FEATURES)))
    frame = risk.risk_frame(risk.parsed_records(spark, tables_dir))
    return frame.select("record_id", (1 / (1 + F.exp(-margin(weights)))).alias("probability"), gaps.alias("missing"))


def risk_factor_selection(spark: SparkSession, tables_dir: str, significant: float = 0.05) -> DataFrame:
    """Start with all factors and drop the least significant one until all are below ``significant``.

    One row per step: the factors fitted, the one dropped afterwards, the greatest p-value and
    the AUC on test records, which have no say in the choice.
    """
    train, test = keyed_split(risk.clean_records(spark, tables_dir).checkpoint(eager=True), "record_id", risk.RISK_SEED)
    rows, factors = estimable(train, [c for c in train.columns if c not in ("record_id", risk.RISK_LABEL)], risk.RISK_LABEL)
    steps, margins = [], []
    while factors:
        found = logistic_significance(rows, factors, risk.RISK_LABEL)
        if set(found) != {"intercept", *factors}:  # the outcomes don't vary
            break
        worst = min(factors, key=lambda c: (-found[c][3], c))
        p_value = found[worst][3]
        dropped = worst if p_value >= significant else None
        margins.append(F.struct(F.lit(len(steps)).alias("step"), margin({c: f[0] for c, f in found.items()}).alias("margin")))
        steps.append((len(steps), factors, dropped, p_value))
        if dropped is None:
            break
        factors = [c for c in factors if c != dropped]
    chosen = spark.createDataFrame(steps, "step int, factors array<string>, dropped string, p_value double")
    if not steps:
        return chosen.withColumn("auc", F.lit(None).cast("double"))
    scored = test.select(F.col(risk.RISK_LABEL).alias("label"), F.inline(F.array(*margins)))
    auc = evaluation.exact_auc(scored, "margin", "label", by=["step"]).select("step", "auc")
    return chosen.join(auc, "step", "left")
