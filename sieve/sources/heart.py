"""Heart-study records: positional typed parsing and a reject report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sieve.functions.parsing import is_missing, parse_as
from sieve.sources.tables import HEART_FIELDS

# The cells of a study CSV file, bound by position.
HEART_SCHEMA = T.StructType(
    [T.StructField(name, T.IntegerType() if t == "int" else T.DoubleType()) for name, t in HEART_FIELDS]
)


def heart_typed(raw: DataFrame, key: str = "record_id") -> DataFrame:
    """Apply the declared heart schema by position to raw text cells.

    ``raw`` holds the key and then 16 text cells in the source column order; the
    cell names are ignored and the declared names and types are used, as a CSV
    read with a declared schema would.  A cell that does not parse becomes null
    and the row stays.
    """
    cells = [c for c in raw.columns if c != key]
    if len(cells) != len(HEART_FIELDS):
        raise ValueError(f"expected {len(HEART_FIELDS)} cells besides {key}, got {len(cells)}")
    return raw.select(
        F.col(key),
        *[parse_as(F.col(cell), type_name).alias(name) for cell, (name, type_name) in zip(cells, HEART_FIELDS)],
    )


def heart_rejects(raw: DataFrame, key: str = "record_id") -> DataFrame:
    """Cells that are present but fail to parse: (record_id, field, raw_value).

    The wide row is unpivoted to one row per cell, so the work is a single map
    stage with no shuffle.  Missing cells (null, empty, ``NA``) are not rejects.
    """
    cells = [c for c in raw.columns if c != key]
    checks = [
        F.struct(
            F.lit(cell).alias("field"),
            F.col(cell).alias("raw_value"),
            (~is_missing(F.col(cell)) & parse_as(F.col(cell), type_name).isNull()).alias("bad"),
        )
        for cell, (_, type_name) in zip(cells, HEART_FIELDS)
    ]
    return (
        raw.select(F.col(key), F.explode(F.filter(F.array(*checks), lambda c: c["bad"])).alias("c"))
        .select(F.col(key), F.col("c.field").alias("field"), F.col("c.raw_value").alias("raw_value"))
    )
