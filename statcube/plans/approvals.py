"""Monthly building approvals jobs.

Approvals arrive as two vintages of one cube, an old dataflow (months up to
mid 2021) and a new one. The national and state table joins them into one
history per series, pivots the three measures side by side, gives every
series a row for every month seen, adds 12-month trailing sums and decodes
the codes to labels.

Plan shape (national and state table): one scan with the slice pushed to
Parquet -> exchange on the series key, shared by the choice of revisions, the measure pivot, the per-series month grid and the trailing window ->
broadcast code-list joins -> write. The month list reaches the grid as a
scalar subquery over the ``time_period`` column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statcube.functions.periods import month_end, month_index
from statcube.operators.codelists import decode_dimensions, resolve_codelists
from statcube.operators.reshape import densify, period_list, pivot_periods, pivot_measures
from statcube.operators.revisions import current_observations, spread
from statcube.operators.windows import trailing_sum
from statcube.plans.common import output, save_csv, save_result
from statcube.sources import tables
from statcube.sources.schemas import APPROVAL_DIMENSIONS, APPROVAL_KEY
from statcube.sources.sinks import read_csv_text

# Building types of the national and state table: the total and the ten
# residential types, in request order.
NATIONAL_BUILDING_TYPES = ["TOT", "150", "130", "134", "133", "132", "131", "120", "122", "121", "110"]
# Region types of the national and state table.
NATIONAL_AND_STATES = ["AUS", "STE"]
# The two vintages of the approvals cube.
OLD_VINTAGE, NEW_VINTAGE = "BA_SA2_2016-21", "BA_SA2"

# Measure codes and their columns.
APPROVAL_MEASURES = {"1": "dwelling_units", "2": "jobs_value", "3": "jobs_count"}
YEAR_END_MEASURES = {"dwelling_units": "year_end_dwelling_units", "jobs_value": "year_end_jobs_value"}

NATIONAL_SERIES = ["region_type", "region", "work_type", "sector", "building_type"]
NATIONAL_KEY = ["region", "region_type", "work_type", "sector", "building_type", "month"]
NATIONAL_LABELS = {"region": "state", "region_type": "region_type_label",
                   "work_type": "work_type_label", "sector": "sector_label",
                   "building_type": "building_type_label"}
NATIONAL_COLUMNS = [*NATIONAL_KEY, "state", "region_type_label", "work_type_label", "sector_label",
                    "building_type_label", "dwelling_units", "jobs_value", "jobs_count",
                    "year_end_dwelling_units", "year_end_jobs_value", "month_end"]

# Presentation names of the national and state CSV.
NATIONAL_HEADERS = {
    "region": "Region Code", "region_type": "Region Type Code", "work_type": "Building Work Type Code",
    "sector": "Sector Code", "building_type": "Building Type Code", "month": "Month",
    "state": "State", "region_type_label": "Region Type", "work_type_label": "Building Work Type",
    "sector_label": "Sector", "building_type_label": "Building Type",
    "dwelling_units": "Dwelling Units", "jobs_value": "Building Jobs Value",
    "jobs_count": "Building Jobs Count", "year_end_dwelling_units": "Year-End Dwelling Units",
    "year_end_jobs_value": "Year-End Building Jobs Value", "month_end": "Month Time",
}

_OBS_COLUMNS = [*APPROVAL_KEY, "obs_value", "prepared_at", "landed_at", "message_id"]


def national_slice(obs: DataFrame) -> DataFrame:
    """National and state rows of the eleven building types."""
    return obs.filter(F.col("building_type").isin(NATIONAL_BUILDING_TYPES)
                      & F.col("region_type").isin(NATIONAL_AND_STATES))


def joined_vintage_cells(obs: DataFrame, series_keys: Sequence[str]) -> DataFrame:
    """Current measures per series and month, both vintages as one history.

    The result is hash-partitioned by ``series_keys``. A series-month present
    in both vintages fails the job: the check is part of each measure's
    aggregate, so it cannot be pruned away.
    """
    series_keys = list(series_keys)
    cur = current_observations(spread(obs.select(*_OBS_COLUMNS), series_keys), APPROVAL_KEY)
    # Two dataflows in one group differ in their 64-bit hashes; fixed-width
    # aggregates keep the pivot a hash aggregate.
    flow = F.xxhash64("dataflow")
    overlap = F.min(flow) != F.max(flow)
    aggs = []
    for code, name in APPROVAL_MEASURES.items():
        cell = F.max(F.when(F.col("measure") == code, F.col("obs_value")))
        aggs.append(F.when(overlap, F.raise_error(
            F.lit("a series-month is present in both vintages")).cast("double")).otherwise(cell).alias(name))
    return cur.groupBy(*series_keys, F.col("time_period").alias("month")).agg(*aggs)


def year_end_table(obs: DataFrame, series_keys: Sequence[str], months: DataFrame | None = None) -> DataFrame:
    """Series x month grid of the three measures with 12-month trailing sums.

    The grid has the months of ``months``, by default those of ``obs``.
    """
    cells = joined_vintage_cells(obs, series_keys)
    months = obs if months is None else months
    grid = densify(cells, series_keys, "month", months.select(F.col("time_period").alias("month")))
    return trailing_sum(grid, series_keys, ["month"], YEAR_END_MEASURES, 12)


def approvals_monthly_table(obs: DataFrame, code_lists: DataFrame) -> DataFrame:
    """The national and state monthly approvals table (see module docstring)."""
    table = year_end_table(national_slice(obs), NATIONAL_SERIES)
    decoded = decode_dimensions(table, resolve_codelists(code_lists), NATIONAL_LABELS)
    return decoded.withColumn("month_end", month_end("month")).select(*NATIONAL_COLUMNS)


def approvals_monthly(spark: SparkSession, base_dir: str, out_root: str | None = None) -> DataFrame:
    """Monthly dwelling units, job value and job count for national and state
    series of eleven building types, both vintages joined, with 12-month
    trailing sums. Writes the result table and a CSV sorted by key."""
    out = output(spark, "approvals_monthly", out_root)
    table = approvals_monthly_table(tables.approval_obs(spark, base_dir),
                                    tables.code_lists(spark, base_dir))
    result = save_result(spark, table, out)
    save_csv(result, out, sort_by=NATIONAL_KEY, headers=NATIONAL_HEADERS)
    return result


# Columns of the CSV export, as read back.
EXPORT_COLUMNS = ["region", "region_type", "work_type", "sector", "building_type", "month", "state",
                  "dwelling_units", "jobs_value", "year_end_dwelling_units", "year_end_jobs_value",
                  "month_end"]


def approvals_csv_export(spark: SparkSession, base_dir: str, out_root: str | None = None) -> DataFrame:
    """Write the monthly approvals table as a CSV folder with presentation
    headers, sorted by key, and return the folder read back as text."""
    out = output(spark, "approvals_csv_export", out_root)
    table = approvals_monthly_table(tables.approval_obs(spark, base_dir),
                                    tables.code_lists(spark, base_dir))
    path = save_csv(table, out, sort_by=NATIONAL_KEY, headers=NATIONAL_HEADERS)
    return read_csv_text(spark, path, EXPORT_COLUMNS, NATIONAL_HEADERS)


def approvals_range_year_end(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calendar-exact 12-month sums of the national and state slice: a month
    missing for the series (or from the whole input) breaks the sum."""
    cells = joined_vintage_cells(national_slice(tables.approval_obs(spark, base_dir)), NATIONAL_SERIES)
    indexed = cells.withColumn("_m", month_index("month"))
    summed = trailing_sum(indexed, NATIONAL_SERIES, ["_m"], YEAR_END_MEASURES, 12, frame="range")
    return summed.select("region", "region_type", "work_type", "sector", "building_type", "month",
                         "dwelling_units", "jobs_value", "year_end_dwelling_units",
                         "year_end_jobs_value")


SMALL_AREA_SERIES = ["region", "work_type", "sector", "building_type"]


def small_area_year_end(spark: SparkSession, base_dir: str, out_root: str | None = None) -> DataFrame:
    """Monthly small-area approvals for every series, both vintages joined,
    with 12-month trailing sums; written partitioned by the state digit of
    the region code."""
    out = output(spark, "small_area_year_end", out_root)
    obs = tables.approval_obs(spark, base_dir)
    sa2 = obs.filter(F.col("region_type") == "SA2")
    table = year_end_table(sa2, ["region_type", *SMALL_AREA_SERIES])
    decoded = decode_dimensions(table, resolve_codelists(tables.code_lists(spark, base_dir)),
                                {"region": "region_label"})
    columns = ["region", "work_type", "sector", "building_type", "month", "region_label",
               "dwelling_units", "jobs_value", "jobs_count", "year_end_dwelling_units",
               "year_end_jobs_value", "month_end"]
    final = (decoded.withColumn("month_end", month_end("month"))
             .withColumn("state_digit", F.substring("region", 1, 1))
             .select(*columns, "state_digit"))
    return save_result(spark, final, out, partition_by=["state_digit"]).select(*columns)


def small_area_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which small areas of a state approve the most dwellings over twelve months, and their growth in a year.

    All work, sectors and building types together; one row per region and month
    with a full 12-month sum. Sums equal to three decimals share a rank.
    """
    sa2 = tables.approval_obs(spark, base_dir).filter(F.col("region_type") == "SA2")
    totals = sa2.filter((F.col("work_type") == "TOT") & (F.col("sector") == "9") & (F.col("building_type") == "TOT"))
    table = year_end_table(totals, ["region_type", *SMALL_AREA_SERIES], months=sa2)
    summed = table.filter(F.col("year_end_dwelling_units").isNotNull()).select(
        "region", "month", F.substring("region", 1, 1).alias("state"), "year_end_dwelling_units")
    year_before = Window.partitionBy("region").orderBy(month_index("month")).rangeBetween(-12, -12)
    year_ago = F.when(month_index("month").isNotNull(), F.max("year_end_dwelling_units").over(year_before))
    largest_first = Window.partitionBy("state", "month").orderBy(F.round("year_end_dwelling_units", 3).desc())
    ranked = summed.withColumns({"year_ago": year_ago, "rank_in_state": F.rank().over(largest_first)})
    decoded = decode_dimensions(ranked, resolve_codelists(tables.code_lists(spark, base_dir)), {"region": "region_label"})
    growth = F.when(F.col("year_ago") != 0, (F.col("year_end_dwelling_units") - F.col("year_ago")) / F.col("year_ago"))
    return decoded.select("region", "month", "state", "region_label", "year_end_dwelling_units", "year_ago",
                          growth.alias("growth"), "rank_in_state")


# Instants between which changes are reported: the offset makes them independent of the session time zone.
CHANGES_SINCE, CHANGES_UNTIL = "2026-09-30T00:00:00Z", "2026-10-31T00:00:00Z"

# Two values differ if they lie apart by more than this share of the larger one.
SAME_WITHIN = 1e-9


def approvals_release_changes(spark: SparkSession, base_dir: str, earlier: str = CHANGES_SINCE,
                              later: str = CHANGES_UNTIL) -> DataFrame:
    """Published monthly approvals figures that changed between two moments, with their old and new values.

    Each moment's table is built from the rows landed by then. A revised month also
    changes the 12-month sums of later months, which are listed too.
    """
    obs = national_slice(tables.approval_obs(spark, base_dir))
    figures = ["dwelling_units", "jobs_value", *YEAR_END_MEASURES.values()]

    def known(moment: str, prefix: str) -> DataFrame:
        table = year_end_table(obs.filter(F.col("landed_at") <= F.lit(moment).cast("timestamp")), NATIONAL_SERIES)
        return table.select(*NATIONAL_KEY, *[F.col(c).alias(f"{prefix}_{c}") for c in figures])

    new, old = known(later, "new"), known(earlier, "old").withColumn("before", F.lit(True))
    changed = F.lit(False)
    for name in figures:
        a, b = F.col(f"old_{name}"), F.col(f"new_{name}")
        changed = changed | F.coalesce(F.abs(a - b) > SAME_WITHIN * F.greatest(F.abs(a), F.abs(b)), a.isNull() != b.isNull())
    return (new.join(old, NATIONAL_KEY, "left").filter(changed)
            .select("region", "region_type", "work_type", "sector", "building_type", "month",
                    F.when(F.col("before"), "revised").otherwise("new").alias("change"),
                    *[f"{prefix}_{c}" for c in figures for prefix in ("old", "new")]))


def approvals_year_end_by_vintage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Twelve-month sums within each vintage, for every series: no sum spans
    the seam between the dataflows, so each vintage's first 11 months are null."""
    obs = tables.approval_obs(spark, base_dir).select(*_OBS_COLUMNS)
    series = ["dataflow", *APPROVAL_DIMENSIONS]
    cur = (current_observations(spread(obs, series), APPROVAL_KEY)
           .select(*series, F.col("time_period").alias("month"), F.col("obs_value").alias("value")))
    grid = densify(cur, series, "month", obs.select("dataflow", F.col("time_period").alias("month")),
                   within=["dataflow"])
    summed = trailing_sum(grid, series, ["month"], {"value": "year_end_value"}, 12)
    return summed.select(*series, "month", "value", "year_end_value")


def approvals_measure_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three measures side by side per series and month, every region
    type, both vintages kept apart, without densifying."""
    obs = tables.approval_obs(spark, base_dir).select(*_OBS_COLUMNS)
    obs = obs.filter(F.col("measure").isin(list(APPROVAL_MEASURES)))
    keys = ["dataflow", "sector", "work_type", "building_type", "region_type", "region", "time_period"]
    cur = current_observations(obs, APPROVAL_KEY)
    return pivot_measures(cur, keys, APPROVAL_MEASURES)


SERIES = list(APPROVAL_DIMENSIONS)


def current_by_series_month(obs: DataFrame, together: Sequence[str] = SERIES) -> DataFrame:
    """Current value per series and month, both vintages as one history.

    A series-month present in both vintages fails the job. Rows are dealt to tasks by ``together``,
    columns of a series or ``time_period``, so that later steps on these need no other exchange.
    """
    cur = current_observations(spread(obs.select(*_OBS_COLUMNS), together), APPROVAL_KEY)
    overlap = F.raise_error(F.lit("a series-month is present in both vintages")).cast("double")
    return (cur.groupBy(*SERIES, F.col("time_period").alias("month"))
            .agg(F.when(F.count("*") > 1, overlap).otherwise(F.max("obs_value")).alias("obs_value")))


def densified_approvals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every approvals series with a row for every month seen anywhere, so
    that row-based windows line up; ``observed`` marks months with a row."""
    obs = tables.approval_obs(spark, base_dir)
    cells = current_by_series_month(obs).withColumn("observed", F.lit(True))
    grid = densify(cells, SERIES, "month", obs.select(F.col("time_period").alias("month")))
    return grid.select(*SERIES, "month", "obs_value",
                       F.coalesce(F.col("observed"), F.lit(False)).alias("observed"))


def approvals_wide_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    """National and state series in wide form: a map from every month of the
    joined history to the series' value."""
    obs = tables.approval_obs(spark, base_dir).filter(F.col("region_type").isin("AUS", "STE"))
    cells = current_by_series_month(obs)
    months = period_list(obs.select(F.col("time_period").alias("month")), "month")
    return pivot_periods(cells, SERIES, "month", "obs_value", months)


def approvals_decoded_long(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current observations in long form, every dimension decoded, with the month's end."""
    obs = tables.approval_obs(spark, base_dir).select(*_OBS_COLUMNS)
    cur = current_observations(obs, APPROVAL_KEY)
    labels = {d: f"{d}_label" for d in APPROVAL_DIMENSIONS}
    decoded = decode_dimensions(cur, resolve_codelists(tables.code_lists(spark, base_dir)), labels)
    return decoded.select(*APPROVAL_KEY, *labels.values(), "obs_value",
                          month_end("time_period").alias("month_end"))
