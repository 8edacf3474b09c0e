"""Strict cell parsing as column expressions.

A CSV cell parses as an integer only when it is an optionally signed run of
decimal digits that fits in 32 bits, and as a double only when it is an
optionally signed decimal number.  Spark's own cast is laxer (it trims white
space and truncates ``20.0`` to ``20``), so the pattern is checked first and
``try_cast`` only handles range overflow.  Everything stays JVM-side.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_PATTERN = r"\A[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"

# Cells that mean "no value" rather than "bad value".
MISSING_MARKERS = ["NA", ""]


def parse_int(cell: Column) -> Column:
    """32-bit integer value of a text cell, or null when it does not parse."""
    return F.when(cell.rlike(INT_PATTERN), cell.try_cast("int"))


def parse_double(cell: Column) -> Column:
    """Double value of a decimal text cell, or null when it does not parse."""
    return F.when(cell.rlike(DECIMAL_PATTERN), cell.try_cast("double"))


def parse_as(cell: Column, type_name: str) -> Column:
    if type_name == "int":
        return parse_int(cell)
    if type_name == "double":
        return parse_double(cell)
    raise ValueError(f"unsupported declared type {type_name!r}")


def is_missing(cell: Column) -> Column:
    """True for absent cells: null, empty or the ``NA`` marker."""
    return cell.isNull() | cell.isin(*MISSING_MARKERS)
