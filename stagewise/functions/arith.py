"""Arithmetic that yields null where the analysis programs yield a missing value.

Spark in ANSI mode raises on division by zero and returns NaN for the square
root of a negative number; the analysis treats both as missing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_divide(a: Column, b: Column) -> Column:
    """a / b, null when b is zero or either side is null."""
    return F.try_divide(a, b)


def safe_mod(a: Column, b: Column) -> Column:
    """Remainder with the sign of ``a`` (not ``pmod``), null when b is zero."""
    return F.when(b != 0, a % b)


def safe_sqrt(x: Column) -> Column:
    """Square root, null for a negative argument."""
    return F.when(x >= 0, F.sqrt(x))


def parse_measure_name(name: Column) -> tuple[Column, Column]:
    """Visit number and label from a measure column name: 'y10' gives (10, 't10').

    The two characters after the first are read as a number; any other text
    gives a null number and a null label.
    """
    t = F.substring(name, 2, 2).try_cast("int")
    return t, F.concat(F.lit("t"), t.cast("string"))
