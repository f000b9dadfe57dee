"""Strict number parsing: the text must be exactly a number; otherwise the value is NULL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TEXT = "^[+-]?[0-9]+\\z"
DECIMAL_TEXT = "^[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?\\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_long(c: Column | str) -> Column:
    """Optional sign and ASCII digits, no spaces, within the signed 64-bit range, else NULL."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast("bigint"))


def strict_int(c: Column | str) -> Column:
    """Optional sign and ASCII digits, no spaces, within the signed 32-bit range, else NULL."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast("int"))


def decimal_double(c: Column | str) -> Column:
    """Optional sign, digits, optional fraction and exponent, as a double; else NULL."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_TEXT), c.try_cast("double"))
