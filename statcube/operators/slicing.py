"""Selecting series by dotted key or by member values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def key_condition(key: str, dimensions: Sequence[str]):
    """Filter expression of a dotted series key over ``dimensions`` (in key order).

    An empty position matches any code; otherwise the position lists codes
    joined by ``+`` and a row matches one of them exactly.
    """
    positions = key.split(".")
    if len(positions) != len(dimensions):
        raise ValueError(f"key {key!r} has {len(positions)} positions, expected {len(dimensions)}")
    cond = F.lit(True)
    for pos, dim in zip(positions, dimensions):
        if pos != "":
            cond = cond & F.col(dim).isin(pos.split("+"))
    return cond


def slice_by_key(df: DataFrame, key: str, dimensions: Sequence[str]) -> DataFrame:
    """Rows whose codes match the dotted ``key``; the filter reaches the scan."""
    return df.filter(key_condition(key, dimensions))
