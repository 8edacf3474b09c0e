"""Table profiles computed in one aggregation pass each.

Every profile here is a global aggregate with partial (map-side) aggregation,
so its shuffle carries one small row per input partition regardless of size.
Wide results are produced by exploding an array of structs built from that one
row, never by collecting to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def schema_string(df: DataFrame) -> str:
    """Column list as ``name:type`` joined by ``', '``, with Spark's simple type names."""
    return ", ".join(f"{f.name}:{f.dataType.simpleString()}" for f in df.schema.fields)


def null_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row: the number of nulls in each column (NaN is not null)."""
    columns = list(columns) if columns is not None else df.columns
    return df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])


def null_pattern_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """How many rows share each combination of null columns (in column order)."""
    flags = [F.when(F.col(c).isNull(), F.lit(c)) for c in columns]
    n_null = sum((F.col(c).isNull().cast("int") for c in columns), F.lit(0))
    return (
        df.select(F.concat_ws(",", *flags).alias("pattern"), n_null.cast("int").alias("n_fields"))
        .groupBy("pattern", "n_fields")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def numeric_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column: field, n_nonnull, mean, stddev (sample), min, max as doubles."""
    stats = []
    for c in columns:
        v = F.col(c).cast("double")
        stats.append(
            F.struct(
                F.lit(c).alias("field"),
                F.count(v).alias("n_nonnull"),
                F.avg(v).alias("mean"),
                F.stddev_samp(v).alias("stddev"),
                F.min(v).alias("min"),
                F.max(v).alias("max"),
            )
        )
    return df.agg(F.array(*stats).alias("s")).select(F.inline("s"))


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per (column, value) row counts, nulls as their own value, with share of all rows.

    The columns are unpivoted to (column, value) pairs and counted in one
    aggregation; a hot value is pre-aggregated map-side before the shuffle.
    """
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in columns]))
    counted = (
        df.select(pairs.alias("p"))
        .select("p.column", "p.value")
        .groupBy("column", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    total = df.select(F.count(F.lit(1))).scalar()
    return counted.select("column", "value", "n", F.try_divide(F.col("n"), total).cast("double").alias("share"))


def table_shape(df: DataFrame, stage: str) -> DataFrame:
    """One row: stage, n_rows, n_columns, schema."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(stage).alias("stage"),
        "n_rows",
        F.lit(len(df.columns)).cast(T.IntegerType()).alias("n_columns"),
        F.lit(schema_string(df)).alias("schema"),
    )
