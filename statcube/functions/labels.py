"""Header parsing and label cleaning for time-series sheets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Edge characters stripped from packed header fields: any Unicode white
# space (tabs and no-break spaces included) and the field separator.
_EDGE_WS_SEMI = r"(?U)^[\s;]+|[\s;]+$"
_EDGE_WS = r"(?U)^\s+|\s+$"

# Whole-value replacements applied to header fields.
BUILDING_TYPE_TOTAL = {"Total (Type of Building)": "Total"}
WORK_TYPE_TOTAL = {"Total (Type of Work)": "Total Work"}


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_edges(col: Column | str) -> Column:
    """Remove leading and trailing white space (spaces, tabs, no-break spaces)."""
    return F.regexp_replace(_c(col), _EDGE_WS, "")


def clean_label(col: Column | str) -> Column:
    """Remove leading and trailing white space and semicolons."""
    return F.regexp_replace(_c(col), _EDGE_WS_SEMI, "")


def split_header(col: Column | str, n_fields: int) -> list[Column]:
    """Split a packed header at its first ``n_fields - 1`` semicolons.

    The last field keeps the remainder; a missing field is null.
    """
    parts = F.split(_c(col), ";", n_fields)
    return [clean_label(F.get(parts, i)) for i in range(n_fields)]


def header_parts(col: Column | str) -> Column:
    """Split at every semicolon, strip each part, drop empty parts."""
    parts = F.transform(F.split(_c(col), ";"), lambda p: strip_edges(p))
    return F.filter(parts, lambda p: p != "")


def replace_labels(col: Column | str, mapping: dict[str, str]) -> Column:
    """Whole-value replacement; other values pass unchanged."""
    c = _c(col)
    out = c
    for old, new in mapping.items():
        out = F.when(c == old, F.lit(new)).otherwise(out)
    return out
