"""Column functions that read expression cells and diagnosis codes.

A cell's value is its text with surrounding spaces removed, read as a plain
finite decimal number: optional sign, digits with an optional point, optional
exponent.  Anything else (``NA``, ``#N/A``, empty text, ``nan``, ``inf``, Java
literals such as ``1d`` or ``0x1p3``, numbers that overflow) is missing.  The
pattern guard runs before the cast, so Spark's more lenient number parser never
sees text it would accept and Python or DuckDB would not.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: sign, digits and point, then an optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# One without an exponent and with few enough digits to be finite, as nearly all cells are.
PLAIN_PATTERN = r"^[+-]?([0-9]{1,300}(\.[0-9]*)?|\.[0-9]+)\z"

# A whole number written as a decimal, such as 4 or 4.0 (used for typed codes).
WHOLE_NUMBER_PATTERN = r"^[+-]?[0-9]+(\.0*)?\z"

_DECIMAL = re.compile(DECIMAL_PATTERN.removeprefix("^").removesuffix(r"\z"))
_INF = float("inf")


def finite_decimal(text: Column) -> Column:
    """The cell's value as a double, or null when it is not a finite decimal."""
    trimmed = F.trim(text)
    number = trimmed.cast("double")
    # Spark reads a cell again wherever its number stands in an expression, so only unusual ones are tested for overflow.
    unusual = F.when(trimmed.rlike(DECIMAL_PATTERN), number)
    return F.when(trimmed.rlike(PLAIN_PATTERN), number).when(F.abs(unusual) < F.lit(_INF), unusual)


def finite_number(text: str) -> float:
    """:func:`finite_decimal` for one text in Python; NaN when it is not a finite decimal."""
    trimmed = text.strip(" ")
    number = float(trimmed) if _DECIMAL.fullmatch(trimmed) else math.nan
    return number if abs(number) < _INF else math.nan


def is_padded(text: Column) -> Column:
    """True when the text carries leading or trailing spaces."""
    return text != F.trim(text)


def whole_number(text: Column) -> Column:
    """Trimmed text read as an int when it is a whole number (``4``, ``4.0``)."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(WHOLE_NUMBER_PATTERN),
                  F.regexp_replace(trimmed, r"\.0*$", "").try_cast("int"))
