"""All published indicators in one long table, with the same dimension codes throughout.

Approvals are monthly, the others quarterly, and workbooks name their members by
label. Here every value is a row under the codes of the code lists, so that one
query can compare indicators.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statcube.operators.codelists import codes_of_labels, resolve_codelists
from statcube.plans import activity, approvals, workbooks
from statcube.plans.codes import building_type_members
from statcube.plans.common import output, save_result
from statcube.plans.observations import month_end_calendar
from statcube.sources import tables

FACT_KEY = ["source", "measure", "region_type", "region", "building_type", "work_type", "sector", "period_end"]

# The workbooks' names of totals and their codes.
TOTAL_CODES = {"region": {"Total (State)": "AUS"}, "building_type": {"Total": "TOT"}, "work_type": {"Total Work": "TOT"},
               "sector": {"Total Sector": "9"}}


def as_facts(table: DataFrame, source: str, measures: Mapping[str, str | None], region_type: Column, period_end: str) -> DataFrame:
    """A row for each value column of ``table`` (``{value: trailing sum or None}``), where either has a value."""
    values = F.array(*[F.struct(F.lit(value).alias("measure"), F.col(value).alias("value"),
                                (F.col(total) if total else F.lit(None).cast("double")).alias("year_end_value"))
                       for value, total in measures.items()])
    rows = table.select(F.lit(source).alias("source"), region_type.alias("region_type"), "region", "building_type", "work_type", "sector",
                        F.col(period_end).alias("period_end"), F.inline(values))
    return rows.filter(F.coalesce("value", "year_end_value").isNotNull())


def with_codes(table: DataFrame, resolved: DataFrame) -> DataFrame:
    """Replace labels of ``region``, ``building_type``, ``work_type`` and ``sector`` by codes; unknown labels stay.

    Of several codes with one label, the least counts. Regions are states, whose codes have one character.
    """
    for column, totals in TOTAL_CODES.items():
        codes = codes_of_labels(resolved, column.upper())
        if column == "region":
            codes = codes.filter(F.length("code") == 1)
        codes = codes.groupBy(F.col("label").alias(column)).agg(F.min("code").alias("code"))
        total = reduce(lambda found, item: found.when(F.col(column) == item[0], item[1]), totals.items(), F.when(F.lit(False), ""))
        table = table.join(codes, column, "left").withColumn(column, F.coalesce(total, "code", column)).drop("code")
    return table


def indicator_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The facts of monthly approvals, quarterly activity and the three workbooks. Two rows for one key fail the job."""
    code_lists = tables.code_lists(spark, base_dir)
    resolved = resolve_codelists(code_lists)
    quarterly = activity.activity_quarterly_table(tables.activity_obs(spark, base_dir), code_lists).withColumnsRenamed(
        {"type_bldg": "building_type", "bld_work_type": "work_type", "sector_own": "sector"})
    national_or_state = F.when(F.col("region") == "AUS", "AUS").otherwise("STE")
    facts = [as_facts(approvals.approvals_monthly_table(tables.approval_obs(spark, base_dir), code_lists), "approvals_monthly",
                      {m: approvals.YEAR_END_MEASURES.get(m) for m in approvals.APPROVAL_MEASURES.values()}, F.col("region_type"), "month_end"),
             as_facts(quarterly, "activity_quarterly", activity.YEAR_END, national_or_state, "quarter_end")]
    for spec in workbooks.SPECS.values():
        table = workbooks.latest_quarterly_table(spark, base_dir, spec).withColumnsRenamed({"state": "region", "building_work_type": "work_type"})
        facts.append(as_facts(with_codes(table, resolved), f"{spec.workbook}_quarterly", {spec.value_column: spec.year_end_column},
                              national_or_state, "quarter_end"))
    twice = F.raise_error(F.lit("two rows for one indicator key")).cast("double")
    return reduce(DataFrame.unionByName, facts).groupBy(*FACT_KEY).agg(
        *[F.when(F.count("*") > 1, twice).otherwise(F.max(c)).alias(c) for c in ("value", "year_end_value")])


def indicator_fact_table(spark: SparkSession, base_dir: str, out_root: str | None = None) -> DataFrame:
    """Write all indicators as one fact table, with the building-type and month-end tables beside it."""
    out = output(spark, "indicator_fact_table", out_root)
    save_result(spark, building_type_members(spark, base_dir), out, "building_types")
    save_result(spark, month_end_calendar(spark, base_dir), out, "month_ends")
    return save_result(spark, indicator_facts(spark, base_dir), out, "facts")
