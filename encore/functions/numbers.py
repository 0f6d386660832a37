"""Strict text-to-number parsing and decimal scaling, all as JVM-side column expressions.

Log fields arrive as text (``userId`` in JSON, every field in CSV). A plain cast would accept
padding, signs or fractions that the warehouse must reject, and in ANSI mode it throws on bad
input, so each parser guards the cast with an exact pattern and yields NULL instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact text shapes accepted by the parsers below.
DIGITS = r"^[0-9]+\z"
SIGNED_DIGITS = r"^[+-]?[0-9]+\z"
DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def digits_to_int(c: Column | str, signed: bool = False) -> Column:
    """Text made only of ASCII digits (optionally signed) as an int; NULL otherwise or on overflow."""
    c = _col(c)
    pattern = SIGNED_DIGITS if signed else DIGITS
    return F.when(c.rlike(pattern), c.try_cast("int"))


def user_id(c: Column | str = "userId") -> Column:
    """The log's textual user id as an int: only ASCII digits within int range, else NULL."""
    return digits_to_int(c)


def text_to_double(c: Column | str) -> Column:
    """A decimal number, optionally with an exponent (``1.54384E+12``), as a double; else NULL."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_NUMBER), c.try_cast("double"))


def text_to_whole_bigint(c: Column | str) -> Column:
    """A decimal or exponent text whose value is a whole number, as a bigint; else NULL."""
    c = _col(c)
    exact = F.when(c.rlike(DECIMAL_NUMBER), c.try_cast("decimal(38,18)"))
    return F.when(exact == F.floor(exact), exact.try_cast("bigint"))


def whole_bigint(c: Column | str) -> Column:
    """A numeric value as a bigint when it has no fraction, else NULL."""
    c = _col(c)
    return F.when(c == F.floor(c), c.try_cast("bigint"))


def to_scale(c: Column | str, precision: int, scale: int) -> Column:
    """Round a double to ``decimal(precision, scale)``.

    Spark converts a double through its shortest decimal form and rounds half away from zero,
    so 1.005 becomes 1.01 rather than the 1.00 its binary value would suggest.
    """
    return _col(c).cast(f"decimal({precision},{scale})")


def truncate_to_whole(c: Column | str, precision: int = 18) -> Column:
    """Drop the fraction (toward zero), as ``decimal(precision, 0)``."""
    c = _col(c)
    whole = F.when(c >= 0, F.floor(c)).otherwise(F.ceil(c))
    return whole.cast(f"decimal({precision},0)")


def whole_seconds(c: Column | str) -> Column:
    """A duration in seconds with its fraction dropped toward zero, as a bigint join key."""
    c = _col(c)
    return F.when(c >= 0, F.floor(c)).otherwise(F.ceil(c))
