"""Checks and estimates on approvals: totals against their parts, unusual values,
larger areas, seasonal adjustment and forecasts.

All start from the current value of each series and month. Windows run over
calendar months, so a month without a row counts as missing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statcube.functions.periods import is_month, month_end, month_index
from statcube.operators.reshape import densify
from statcube.operators.revisions import spread
from statcube.operators.windows import trailing_sum
from statcube.plans import approvals
from statcube.plans.approvals import SERIES, SMALL_AREA_SERIES, YEAR_END_MEASURES
from statcube.sources import tables

# Codes that are the sum of others.
TOTALS = {
    "sector": {"9": ["1", "5"]},
    "work_type": {"TOT": ["1", "2", "7"], "8": ["2", "7"]},
    "building_type": {
        "TOT": ["100", "700"], "100": ["110", "150"], "150": ["120", "130"], "120": ["121", "122"], "700": ["200", "300", "400"],
        "200": ["210", "220", "230", "290"], "300": ["310", "320", "330", "390"],
        "400": ["410", "420", "430", "440", "450", "469", "490"]},
}

# A total and its rounded parts may lie this far apart.
ROUNDING = 0.25


def _sums_with(dimension: str) -> Column:
    """The comparisons that a row takes part in by its code: as the total, or as a part of it."""
    column, sums = F.col(dimension), []
    for total, parts in TOTALS[dimension].items():
        entry = F.struct(F.lit(dimension).alias("dimension"), F.lit(total).alias("code"), (column == total).alias("is_total"),
                         F.lit(len(parts)).alias("parts"))
        sums.append(F.when(column.isin(total, *parts), entry))
    return F.array(*sums)


def approval_totals_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Totals that disagree with the sum of their parts by more than rounding.

    ``unequal``: all parts have a value. ``exceeded``: some are missing, and the others already exceed the total.
    """
    # A total and its parts differ in none of these columns.
    together = [c for c in SERIES if c not in TOTALS] + ["time_period"]
    cells = approvals.current_by_series_month(tables.approval_obs(spark, base_dir), together).filter("obs_value is not null")
    # Each row goes to all of its comparisons at once, under the key that the total has.
    rows = cells.withColumn("sum", F.explode(F.array_compact(F.concat(*map(_sums_with, TOTALS))))).select(
        *[F.when(F.col("sum.dimension") == c, F.col("sum.code")).otherwise(F.col(c)).alias(c) if c in TOTALS else F.col(c) for c in SERIES],
        "month", "obs_value", "sum.dimension", "sum.is_total", "sum.parts")
    part = F.when(~F.col("is_total"), F.col("obs_value"))
    sums = rows.groupBy("dimension", *SERIES, "month", "parts").agg(
        F.max(F.when(F.col("is_total"), F.col("obs_value"))).alias("total"), F.sum(part).alias("parts_sum"),
        F.count(part).cast("int").alias("n_parts")).withColumn("difference", F.col("total") - F.col("parts_sum"))
    finding = F.when((F.col("n_parts") == F.col("parts")) & (F.abs("difference") > ROUNDING), "unequal").when(
        (F.col("n_parts") < F.col("parts")) & (F.col("difference") < -ROUNDING), "exceeded")
    return sums.withColumn("finding", finding).filter("finding is not null").select(
        "dimension", *SERIES, "month", "finding", "total", "parts_sum", "n_parts", "difference")


def _median(values: Column) -> Column:
    ordered, size = F.sort_array(values), F.size(values)
    return (F.get(ordered, F.floor((size - 1) / 2).cast("int")) + F.get(ordered, F.floor(size / 2).cast("int"))) / 2


def approval_outliers_report(spark: SparkSession, base_dir: str, threshold: float = 10) -> DataFrame:
    """Values far from what their series showed in the 24 months before.

    ``distance`` from the median is in units of the median absolute distance (at least 1).
    Series with fewer than 12 earlier values are not judged.
    """
    cells = approvals.current_by_series_month(tables.approval_obs(spark, base_dir))
    before = Window.partitionBy(*SERIES).orderBy("position").rangeBetween(-24, -1)
    judged = (cells.filter("obs_value is not null").withColumn("position", month_index("month")).filter("position is not null")
              .withColumn("earlier", F.collect_list("obs_value").over(before)).filter(F.size("earlier") >= 12))

    def distances(usual: Column) -> Column:
        return F.struct(usual.alias("usual"), F.transform("earlier", lambda v: F.abs(v - usual)).alias("away"))

    # Each step is a generated row, so that later filters don't repeat the medians for every earlier value.
    away = judged.select("*", F.inline(F.transform(F.array(_median(F.col("earlier"))), distances)))
    return (away.select("*", F.explode(F.array(F.greatest(_median(F.col("away")), F.lit(1.0)))).alias("spread"))
            .withColumn("distance", (F.col("obs_value") - F.col("usual")) / F.col("spread")).filter(F.abs("distance") > threshold)
            .select(*SERIES, "month", "obs_value", "usual", "spread", "distance", F.size("earlier").cast("long").alias("n_earlier")))


# Larger areas and how many characters of a small area's code name them.
LARGER_AREAS = {"SA3": 5, "SA4": 3}


def regional_approvals_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Small-area approvals added up to the two levels of larger areas, with 12-month sums.

    ``n_areas`` counts the small-area series of a larger one, ``n_reporting`` those with dwelling units in the month.
    """
    obs = tables.approval_obs(spark, base_dir).filter(F.col("region_type") == "SA2")
    small = approvals.joined_vintage_cells(obs, SMALL_AREA_SERIES)
    # Months without a row add nothing, so the sums need no full grid of small areas; each series is counted at its first row.
    first = F.row_number().over(Window.partitionBy(*SMALL_AREA_SERIES).orderBy("month")) == 1
    areas = F.array(*[F.struct(F.lit(kind).alias("region_type"), F.substring("region", 1, size).alias("area")) for kind, size in LARGER_AREAS.items()])
    measures = list(approvals.APPROVAL_MEASURES.values())
    series = ["region_type", *SMALL_AREA_SERIES]
    parts = small.withColumn("first", first.cast("int")).select("*", F.inline(areas)).drop("region").withColumnRenamed("area", "region")
    sums = (spread(parts, series, sized_by=obs).groupBy(*series, "month").agg(
        *[F.sum(m).alias(m) for m in measures], F.sum("first").alias("n_first"), F.count("dwelling_units").alias("n_reporting")))
    grid = densify(sums, series, "month", obs.select(F.col("time_period").alias("month")))
    table = trailing_sum(grid, series, ["month"], YEAR_END_MEASURES, 12)
    return table.select("region_type", "region", "work_type", "sector", "building_type", "month", *measures,
                        F.sum("n_first").over(Window.partitionBy(*series)).alias("n_areas"),
                        F.coalesce("n_reporting", F.lit(0)).alias("n_reporting"), *YEAR_END_MEASURES.values(), month_end("month").alias("month_end"))


def seasonally_adjusted_approvals(spark: SparkSession, base_dir: str) -> DataFrame:
    """National and state approvals without their yearly pattern.

    The trend is a centred 12-month mean. A month name's pattern is its mean distance from
    the trend, shifted so that the twelve add up to 0.
    """
    table = approvals.year_end_table(approvals.national_slice(tables.approval_obs(spark, base_dir)), approvals.NATIONAL_SERIES)
    series = [*approvals.NATIONAL_SERIES, "measure"]
    values = table.select(*approvals.NATIONAL_KEY, month_index("month").alias("position"), F.inline(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in YEAR_END_MEASURES])))
    ordered = Window.partitionBy(*series).orderBy("position")
    wide, narrow = ordered.rangeBetween(-6, 6), ordered.rangeBetween(-5, 5)
    # Half of both sums: the outermost months have half the weight.
    trend = F.when(F.col("position").isNotNull() & (F.count("value").over(wide) == 13),
                   (F.sum("value").over(wide) + F.sum("value").over(narrow)) / 24)
    whole, name = Window.partitionBy(*series), F.col("position") % 12
    away = F.col("value") - F.col("trend")
    names = F.array(*[F.avg(F.when(name == i, away)).over(whole) for i in range(12)])
    mean = F.aggregate("names", F.lit(0.0), lambda total, v: total + v) / 12
    return (values.withColumn("trend", trend).withColumn("names", names)
            .withColumn("pattern", F.get("names", name) - mean)
            .select(*approvals.NATIONAL_SERIES, "measure", "month", "value", "trend", "pattern", (F.col("value") - F.col("pattern")).alias("adjusted"))
            .select("region", "region_type", "work_type", "sector", "building_type", "measure", "month", "value", "trend", "pattern", "adjusted"))


# A value's weight in a forecast shrinks by this factor with each month of age.
MEMORY = 0.98


def small_area_forecast(spark: SparkSession, base_dir: str, until: str | None = None) -> DataFrame:
    """Dwellings that each small area is expected to approve in the twelve months after ``until``.

    ``until`` is a month (default: the last one with a row); later rows are not used. A forecast is the
    series' mean, in which recent months weigh more, times the month's usual share among all small
    areas of that type of work, sector and building. Series with fewer than 24 values have none.
    """
    obs = tables.approval_obs(spark, base_dir).filter((F.col("region_type") == "SA2") & is_month("time_period"))
    last = month_index(F.lit(until)) if until else obs.select(F.max(month_index("time_period"))).scalar()
    cells = (approvals.joined_vintage_cells(obs, SMALL_AREA_SERIES).filter("dwelling_units is not null")
             .select(*SMALL_AREA_SERIES, F.col("dwelling_units").alias("value"), month_index("month").alias("position"), last.alias("last"))
             .filter("position <= last"))
    weight = F.pow(F.lit(MEMORY), F.col("last") - F.col("position"))
    levels = cells.groupBy(*SMALL_AREA_SERIES, "last").agg(
        F.count("*").alias("n"), (F.sum(F.col("value") * weight) / F.sum(weight)).alias("level")).filter("n >= 24")
    kind, name = ["work_type", "sector", "building_type"], (F.col("position") % 12).alias("name")
    # Shares come from means of whole years before the forecast, so that growth is not taken for a season.
    by_name = cells.filter(F.col("last") - F.col("position") < 48).groupBy(*kind, name).agg(F.avg("value").alias("mean"))
    shares = by_name.withColumn("share", F.col("mean") / F.avg("mean").over(Window.partitionBy(*kind))).drop("mean")
    ahead = levels.withColumn("position", F.explode(F.sequence(F.col("last") + 1, F.col("last") + 12))).withColumn("name", name)
    month = F.format_string("%04d-%02d", F.floor(F.col("position") / 12), F.col("position") % 12 + 1)
    return ahead.join(shares, [*kind, "name"], "left").select(
        *SMALL_AREA_SERIES, month.alias("month"),
        F.greatest(F.col("level") * F.coalesce("share", F.lit(1.0)), F.lit(0.0)).alias("forecast"))
