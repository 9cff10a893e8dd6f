"""Numbers in landed text and observation values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from statcube.functions.labels import strip_edges

# A decimal number: optional sign, digits, optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def nan_to_null(col: Column | str) -> Column:
    """Missing observations arrive as null or NaN; keep only null."""
    c = _c(col)
    return F.when(~F.isnan(c), c)


def is_decimal_text(text: Column | str) -> Column:
    """True if the edge-stripped text is a decimal number; null for null text."""
    return strip_edges(_c(text)).rlike(DECIMAL_PATTERN)


def parse_decimal(text: Column | str) -> Column:
    """The edge-stripped text as a double, null if it is not a decimal number."""
    t = strip_edges(_c(text))
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def parse_integer(text: Column | str) -> Column:
    t = strip_edges(_c(text))
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("int"))


def cast_measure(col: Column | str, strict: bool = True) -> Column:
    """Cast text to double; with ``strict`` a non-numeric value fails the job."""
    c = _c(col)
    value = parse_decimal(c)
    if not strict:
        return value
    return F.when(c.isNotNull() & value.isNull(),
                  F.raise_error(F.concat(F.lit("non-numeric measure: "), c)).cast("double")
                  ).otherwise(value)
