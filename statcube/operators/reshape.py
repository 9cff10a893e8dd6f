"""Reshaping between long and wide forms, and period grids.

The canonical form is long: dimension codes, a period, a value. Measures are
pivoted side by side with conditional aggregates (one exchange, no discovery
job), periods are pivoted into a ``map<string, double>`` so that a new period
adds map entries rather than columns, and period grids are built by exploding
a bounded period list computed by a scalar subquery, never by a cross join.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pivot_measures(df: DataFrame, keys: Sequence[str], measures: Mapping[str, str],
                   measure: str = "measure", value: str = "obs_value",
                   strict: bool = True) -> DataFrame:
    """One row per ``keys``, a column per measure code (``{code: column}``).

    With ``strict``, a cell holding two different values (null counting as a
    value) fails the job; the guard sits inside each measure's expression so
    that column pruning cannot drop it. A row whose measures are all null stays.
    """
    aggs = [measure_cell(F.col(measure) == code, F.col(value), out, strict).alias(out)
            for code, out in measures.items()]
    return df.groupBy(*keys).agg(*aggs)


def measure_cell(hit: Column, value: Column, name: str, strict: bool = True) -> Column:
    """Aggregate expression: the value of the rows where ``hit`` holds."""
    v = F.when(hit, value)
    cell = F.max(v)
    if not strict:
        return cell
    n_rows = F.count(F.when(hit, F.lit(1)))
    n_values = F.count(v)
    conflict = (n_rows > 1) & ((F.min(v) != F.max(v)) | ((n_values > 0) & (n_values < n_rows)))
    return F.when(conflict, F.raise_error(F.lit(f"two values for one {name} cell")).cast("double")
                  ).otherwise(cell)


def period_list(periods: DataFrame, period: str) -> Column:
    """Sorted distinct values of ``period`` as one array, by scalar subquery.

    The subquery runs once; its result, a value per month or quarter of the
    calendar, reaches every task as a literal. Nulls are left out.
    """
    return periods.select(F.array_sort(F.collect_set(F.col(period)))).scalar()


def period_grid(series: DataFrame, series_keys: Sequence[str], periods: Column,
                period: str) -> DataFrame:
    """A row per series and period; ``periods`` is an array column."""
    return series.select(*series_keys, F.explode(periods).alias(period))


def densify(cells: DataFrame, series_keys: Sequence[str], period: str,
            periods: DataFrame | None = None, within: Sequence[str] = ()) -> DataFrame:
    """Give every series of ``cells`` a row for every period of ``periods``.

    ``cells`` holds at most one row per series and period. ``periods``
    (default: ``cells``) supplies the period values; with ``within`` (columns
    that are also series keys, e.g. the dataflow) each series gets the periods
    seen in its own group only. Missing cells come back with null values. Cells
    without a period (a malformed label) have no place in the grid and are left out.

    Each series' cells are collected into a map keyed by period (bounded by
    the period list) and the period list is exploded against it: one
    aggregation on the series keys, no join and no cross join. When ``cells``
    is hash-partitioned by the series keys, this and a window over the series
    run without another exchange.
    """
    series_keys, within = list(series_keys), list(within)
    values = [c for c in cells.columns if c not in series_keys and c != period]
    source = periods if periods is not None else cells
    packed = cells.filter(F.col(period).isNotNull()).groupBy(*series_keys).agg(F.map_from_entries(F.collect_list(
        F.struct(F.col(period), F.struct(*[F.col(v) for v in values])))).alias("_cells"))
    if not within:
        grid = packed.select(*series_keys, "_cells", F.explode(period_list(source, period)).alias(period))
    else:
        lists = group_period_lists(source, within, period)
        grid = packed.join(lists, within, "left").select(
            *series_keys, "_cells", F.explode("_periods").alias(period))
    cell = F.try_element_at(F.col("_cells"), F.col(period))
    return grid.select(*series_keys, period, *[cell[v].alias(v) for v in values])


def group_period_lists(periods: DataFrame, within: Sequence[str], period: str) -> DataFrame:
    """One row per group with the sorted distinct periods seen in it (``_periods``)."""
    return periods.groupBy(*within).agg(F.array_sort(F.collect_set(F.col(period))).alias("_periods"))


def pivot_periods(df: DataFrame, keys: Sequence[str], period: str, value: str,
                  periods: Column, out: str = "values") -> DataFrame:
    """Wide form: one row per ``keys`` with ``out`` mapping every period of
    ``periods`` (an array column) to the value, null where absent.

    A series holds at most one value per period, so its collected entries are
    bounded by the period list.
    """
    keys = list(keys)
    collected = df.groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.struct(F.col(period), F.col(value)))).alias("_m"))
    # The period list is projected first: a subquery may not sit inside a lambda.
    listed = collected.select(*keys, "_m", periods.alias("_periods"))
    return listed.select(*keys, fill_periods(F.col("_m"), F.col("_periods")).alias(out))


def fill_periods(values: Column, periods: Column) -> Column:
    """A map from every period of ``periods`` to its entry in ``values`` (or null)."""
    return F.map_from_arrays(periods, F.transform(periods, lambda p: F.try_element_at(values, p)))


def unpivot_map(df: DataFrame, ids: Sequence[str], map_col: str = "values",
                period: str = "period", value: str = "value") -> DataFrame:
    """Wide map form back to long rows; null values are kept."""
    return df.select(*ids, F.explode(map_col).alias(period, value))


def unpivot_columns(df: DataFrame, ids: Sequence[str], columns: Sequence[str],
                    variable: str = "variable", value: str = "value") -> DataFrame:
    """Columns to rows (``melt``); null values are kept."""
    return df.unpivot(list(ids), list(columns), variable, value)
