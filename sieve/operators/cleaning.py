"""Row and cell cleaning: all narrow transformations, no shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def sentinel_to_null(
    df: DataFrame, sentinels: Sequence[str] = ("?",), columns: Sequence[str] | None = None, trim: bool = False
) -> DataFrame:
    """Null every string cell that equals a sentinel.

    Matching is exact by default: ``' ?'`` is a different value from ``'?'``
    and stays unless listed.  ``trim=True`` compares cells with surrounding
    spaces removed, so ``' ?'`` matches ``'?'`` too.
    """
    targets = set(columns) if columns is not None else set(string_columns(df))
    sentinels = list(sentinels)

    def probe(c: str):
        return F.trim(F.col(c)) if trim else F.col(c)

    return df.select(
        *[
            F.when(~probe(c).isin(*sentinels), F.col(c)).alias(c) if c in targets else F.col(c)
            for c in df.columns
        ]
    )


def drop_null_rows(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null (or NaN, in floating columns) in any checked column."""
    return df.na.drop(how="any", subset=list(subset) if subset is not None else None)


def filter_labels(df: DataFrame, label: str, allowed: Sequence[str]) -> DataFrame:
    """Keep rows whose label equals one of ``allowed`` exactly; null labels go."""
    return df.where(F.col(label).isin(*allowed))


def fill_null_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace null text with ``''``; every non-null value is kept byte for byte."""
    return df.na.fill("", subset=list(columns))
