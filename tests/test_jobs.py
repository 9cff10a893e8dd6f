"""Job-level checks that plain SQL cannot state: laws, failures and plans."""

import datetime as dt
import os

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

import support
from statcube.plans import approvals, observations, workbooks
from statcube.plans.catalog import JOBS
from statcube.sources import sinks

ERRORS = (PySparkException, Py4JJavaError)


def small():
    return os.path.join(support.data_root(), "sf0.001")


def test_approx_distinct_series_within_three_percent(spark):
    base = small()
    est = {(r.dataflow, r.region_type): (r.n_series, r.n_rows)
           for r in observations.approx_distinct_series(spark, base).collect()}
    cols = ["measure", "sector", "work_type", "building_type", "region", "freq"]
    obs = spark.read.parquet(f"{base}/approval_obs.parquet")
    exact = obs.groupBy("dataflow", "region_type").agg(
        F.count_distinct(F.struct(*cols)).alias("n"), F.count(F.lit(1)).alias("rows")).collect()
    for r in exact:
        n_series, n_rows = est[(r.dataflow, r.region_type)]
        assert abs(n_series - r.n) <= 0.03 * r.n
        assert n_rows == r.rows


def test_as_known_at_after_every_landing_equals_current(spark):
    base = small()
    late = observations.approvals_as_known_at(spark, base, cutoff="2100-01-01 00:00:00")
    cur = JOBS["current_approval_observations"](spark, base).select(*late.columns)
    assert sorted(late.collect()) == sorted(cur.collect())


def test_ingest_law_output_plus_quarantine_equals_distinct_input(spark):
    base = os.path.join(support.data_root(), "odd")
    obs = spark.read.parquet(f"{base}/approval_obs.parquet")
    good, bad = observations.validated_approvals(obs)
    assert good.count() + bad.distinct().count() == obs.distinct().count()


def test_vintage_overlap_fails_the_joined_history(spark):
    t = dt.datetime(2024, 1, 1)
    # Made-up observations: one national series-month in both vintages.
    rows = [(1, flow, "1", "9", "TOT", "TOT", "AUS", "AUS", "M", "2021-06", 1.0, None, None, t, t)
            for flow in (approvals.OLD_VINTAGE, approvals.NEW_VINTAGE)]
    from statcube.sources.schemas import APPROVAL_OBS
    obs = spark.createDataFrame(rows, APPROVAL_OBS)
    with pytest.raises(ERRORS):
        approvals.year_end_table(approvals.national_slice(obs), approvals.NATIONAL_SERIES).collect()


def test_csv_round_trip_keeps_text(spark, tmp_path):
    # Made-up labels with a comma, a quote, edge spaces and a dollar sign.
    df = spark.createDataFrame([("a, b", ' "q" ', 12.0, dt.date(2024, 2, 29)),
                                ("$'000", None, 12345678.9, None), ("x", "", 0.1 + 0.2, None)],
                               "k string, label string, v double, d date")
    path = str(tmp_path / "out")
    sinks.write_csv(df, path, sort_by=["k"])
    back = sinks.read_csv_text(spark, path).collect()
    assert [tuple(r) for r in back] == [("$'000", None, "12345678.9", None),
                                        ("a, b", ' "q" ', "12.0", "2024-02-29"),
                                        ("x", "", "0.30000000000000004", None)]


def test_approvals_csv_export_reads_back_as_the_table(spark):
    base = small()
    table = approvals.approvals_monthly_table(spark.read.parquet(f"{base}/approval_obs.parquet"),
                                              spark.read.parquet(f"{base}/code_lists.parquet"))
    text = sinks.as_csv_text(table).select(*approvals.EXPORT_COLUMNS)
    back = approvals.approvals_csv_export(spark, base)
    assert sorted(back.collect()) == sorted(text.collect())


def test_duplicate_downloads_group_identical_cells(spark):
    base = small()
    out = workbooks.duplicate_workbook_downloads(spark, base).collect()
    by_path = {r.path: r for r in out}
    for r in out:
        canon = by_path[r.canonical_path]
        assert canon.workbook == r.workbook and canon.run_id <= r.run_id


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_national_plan_pushes_the_slice_and_joins_small_code_lists(spark):
    base = small()
    table = approvals.approvals_monthly_table(spark.read.parquet(f"{base}/approval_obs.parquet"),
                                              spark.read.parquet(f"{base}/code_lists.parquet"))
    plan = table._jdf.queryExecution().executedPlan().toString()
    assert "In(building_type" in plan and "In(region_type" in plan
    # The month list is a scalar subquery, and small code lists are sent to the rows.
    assert "Subquery" in plan and "SortMergeJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    read_schemas = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert read_schemas and not any("obs_comment" in line for line in read_schemas)
    # One scan of the observations feeds the pivot, the grid and the window.
    assert plan.count("approval_obs.parquet") <= 2
