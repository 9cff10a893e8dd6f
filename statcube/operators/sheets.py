"""Time-series sheets as cell tables.

A decoded workbook is a cell table ``(path, sheet, row, col, cell)`` with
1-based positions and no row for an empty cell. On the data sheet, row 1
holds one packed header per series column (from column 2), rows 2-10 hold
the preamble (unit, series type, data type, frequency, collection month,
series start, series end, number of observations, series id) and each later
row holds a quarter's date in column 1 as a day serial.

The grid of a sheet (every header column for every data row, absent cells as
nulls) is built by exploding each path's list of data rows onto its header
columns: the work spreads over header columns rather than landing on one
task per workbook.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statcube.functions.numbers import is_decimal_text, parse_decimal, parse_integer
from statcube.functions.labels import strip_edges
from statcube.functions.periods import quarter_end_of_date, quarter_of_date, serial_to_date
from statcube.operators.revisions import spread

DATA_SHEET = "Data1"
HEADER_ROW = 1
FIRST_DATA_ROW = 11
# Preamble rows of a series column.
PREAMBLE_ROWS = {2: "unit", 3: "series_type", 4: "data_type", 5: "frequency",
                 6: "collection_month", 7: "series_start", 8: "series_end", 9: "n_declared",
                 10: "series_id"}


def sheet_cells(cells: DataFrame, sheet: str = DATA_SHEET) -> DataFrame:
    """Cells of one sheet, one row per position (repeated copies collapse)."""
    return (spread(cells.filter(F.col("sheet") == sheet), ["path", "col"]).groupBy("path", "row", "col")
            .agg(F.max("cell").alias("cell")))


def headers(sheet: DataFrame) -> DataFrame:
    """``(path, col, header)``: the row-1 cell of every series column."""
    return sheet.filter((F.col("row") == HEADER_ROW) & (F.col("col") >= 2)).select(
        "path", "col", F.col("cell").alias("header"))


def data_rows(sheet: DataFrame) -> DataFrame:
    """``(path, row, serial, date, quarter, quarter_end)`` of every data row."""
    dates = sheet.filter((F.col("col") == 1) & (F.col("row") >= FIRST_DATA_ROW))
    serial = parse_integer("cell")
    date = serial_to_date(serial)
    return dates.select("path", "row", serial.alias("serial"), F.when(serial.isNotNull(), date).alias("date"),
                        quarter_of_date(F.when(serial.isNotNull(), date)).alias("quarter"),
                        F.when(serial.isNotNull(), quarter_end_of_date(date)).alias("quarter_end"))


def data_cells(sheet: DataFrame) -> DataFrame:
    """``(path, row, col, cell, value, numeric)`` of the data area."""
    area = sheet.filter((F.col("row") >= FIRST_DATA_ROW) & (F.col("col") >= 2))
    return area.select("path", "row", "col", "cell", parse_decimal("cell").alias("value"),
                       is_decimal_text("cell").alias("numeric"))


def non_numeric(cells: DataFrame) -> DataFrame:
    """Data cells whose text is not a number; empty or null text is not listed."""
    stripped = strip_edges("cell")
    return cells.filter(F.col("cell").isNotNull() & (stripped != "") & ~is_decimal_text("cell"))


def series_grid(heads: DataFrame, rows: DataFrame) -> DataFrame:
    """Every header column of a path crossed with that path's data rows.

    ``rows`` must have ``path``, ``row`` and the period columns; rows whose
    date is null (no day serial) cannot be placed and are left out.
    """
    per_path = (rows.filter(F.col("date").isNotNull()).groupBy("path")
                .agg(F.collect_list(F.struct("row", "date", "quarter", "quarter_end")).alias("_rows")))
    joined = heads.join(per_path, "path", "inner")
    exploded = joined.select(*heads.columns, F.explode("_rows").alias("_r"))
    return exploded.select(*heads.columns, "_r.row", "_r.date", "_r.quarter", "_r.quarter_end")


def with_values(grid: DataFrame, cells: DataFrame) -> DataFrame:
    """Attach cell text and value to each grid position (null where absent)."""
    return grid.join(cells.select("path", "row", "col", "cell", "value", "numeric"),
                     ["path", "row", "col"], "left")
