"""Trailing sums ("Year-End" columns).

A trailing sum over n periods is the sum of the row and the n-1 preceding
rows of its series, and is null unless all n values are present: one missing
value nulls n results, and the first n-1 rows of a series are null. The row
frame counts grid rows (densify first); the range frame counts calendar
periods, so a period absent from the whole input also breaks the sum.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def trailing_window(partition: Sequence[str], order: Sequence[str | Column], n: int,
                    frame: str = "rows"):
    w = Window.partitionBy(*partition).orderBy(*order)
    if frame == "rows":
        return w.rowsBetween(-(n - 1), 0)
    if frame == "range":
        return w.rangeBetween(-(n - 1), 0)
    raise ValueError(f"frame must be 'rows' or 'range', not {frame!r}")


def trailing_sum(df: DataFrame, partition: Sequence[str], order: Sequence[str | Column],
                 measures: Mapping[str, str], n: int, frame: str = "rows") -> DataFrame:
    """Add ``{source: output}`` trailing sums over ``n`` rows (or range units).

    With ``frame="range"`` the single ``order`` expression must be an integer
    period index (months or quarters since a fixed origin).
    """
    w = trailing_window(partition, order, n, frame)
    return df.withColumns({out: F.when(F.count(src).over(w) == n, F.sum(src).over(w))
                           for src, out in measures.items()})
