"""Reports on small made-up tables, with expected rows worked out by hand."""

import datetime as dt

import numpy as np
import pytest

from statcube.plans import analysis, approvals, codes, facts
from statcube.sources.schemas import TABLES
from statcube.sources.sinks import as_csv_text

CODES = dict(measure="1", sector="9", work_type="TOT", building_type="TOT", region_type="SA2", freq="M", dataflow="BA_SA2")


@pytest.fixture
def landed(spark, tmp_path):
    """Write made-up rows (dicts; absent columns are null) as landed tables and return their folder."""
    def write(**tables):
        for name, rows in tables.items():
            values = [tuple(row.get(f.name) for f in TABLES[name]) for row in rows]
            spark.createDataFrame(values, TABLES[name]).write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)
    return write


def observation(region, period, value, day=1, message=1, **more):
    at = dt.datetime(2024, 1, day)
    return {**CODES, "message_id": message, "region": region, "time_period": period, "obs_value": float(value),
            "prepared_at": at, "landed_at": at, **more}


def months(first_year, n):
    return [f"{first_year + i // 12}-{i % 12 + 1:02d}" for i in range(n)]


def test_labels_of_a_code_in_order(spark, landed):
    folder = landed(code_lists=[dict(dimension="D", code="1", label=label, ordinal=i) for i, label in
                                [(1, "a"), (2, "a"), (5, "b"), (7, "a")]] + [dict(dimension="D", code="2", label="a", ordinal=3)])
    got = sorted(tuple(r) for r in codes.code_list_label_history(spark, folder).filter("code = '1'").collect())
    assert got == [("D", "1", 1, "a", 1, 5, 2), ("D", "1", 2, "b", 5, 7, 1), ("D", "1", 3, "a", 7, None, 1)]
    assert codes.code_list_label_history(spark, folder).count() == 4


def test_growth_and_rank_of_small_areas(spark, landed):
    # 12-month sums: 12 and then 24 for the first area, 24 throughout for the second; the third is in another state.
    rows = [observation("101", p, 1 if i < 12 else 2) for i, p in enumerate(months(2021, 24))]
    rows += [observation("102", p, 2) for p in months(2021, 24)] + [observation("201", p, 0) for p in months(2021, 24)]
    folder = landed(approval_obs=rows, code_lists=[dict(dimension="REGION", code="101", label="Town", ordinal=1)])
    got = {(r.region, r.month): tuple(r)[2:] for r in approvals.small_area_growth(spark, folder).collect()}
    assert got["101", "2021-12"] == ("1", "Town", 12.0, None, None, 2)
    assert got["101", "2022-12"] == ("1", "Town", 24.0, 12.0, 1.0, 1)
    assert got["102", "2022-12"] == ("1", None, 24.0, 24.0, 0.0, 1)
    assert got["201", "2022-12"] == ("2", None, 0.0, 0.0, None, 1)
    assert len(got) == 39


def test_a_revision_changes_the_sums_after_it(spark, landed):
    state = dict(region_type="STE")
    rows = [observation("1", p, 1, **state) for p in months(2022, 14)]
    rows += [observation("1", "2022-02", 5, day=10, **state), observation("1", "2023-03", 1, day=10, **state)]
    table = approvals.approvals_release_changes(spark, landed(approval_obs=rows), "2024-01-05T00:00:00Z", "2024-01-20T00:00:00Z")
    got = {r.month: (r.change, r.old_dwelling_units, r.new_dwelling_units, r.old_year_end_dwelling_units, r.new_year_end_dwelling_units)
           for r in table.collect()}
    # February's revision is in the sums of December and January, and in February's own month.
    assert got == {"2022-02": ("revised", 1.0, 5.0, None, None), "2022-12": ("revised", 1.0, 1.0, 12.0, 16.0),
                   "2023-01": ("revised", 1.0, 1.0, 12.0, 16.0), "2023-03": ("new", None, 1.0, None, 12.0)}


def test_numbers_are_the_shortest_plain_decimals(spark):
    random = np.random.default_rng(5)
    values = [*random.integers(0, 2 ** 63, 20_000).view(np.float64).tolist(), *(random.random(20_000) * 1e6).tolist(),
              *np.round(random.random(20_000) * 1e5, 2).tolist(), 0.0, -0.5, 12.0, 5e-7, 1e22, 2.0 ** -44, 2e-3]
    values = [v for v in values if np.isfinite(v)]
    rows = as_csv_text(spark.createDataFrame([*enumerate(values), (-1, None), (-1, float("nan"))], "i int, v double")).collect()
    assert [r.v for r in rows[-2:]] == [None, None]
    wrong = [(v, rows[i].v) for i, v in enumerate(values) if rows[i].v != np.format_float_positional(v, unique=True, trim="0")]
    assert not wrong, (len(wrong), wrong[:5])


def test_totals_are_compared_with_all_their_parts_or_exceeded_by_some(spark, landed):
    rows = [("9", 10), ("1", 6), ("5", 3)]
    full = [observation("101011001", "2024-01", v, sector=s) for s, v in rows]
    partial = [observation("101011001", "2024-02", 5, sector="9"), observation("101011001", "2024-02", 7, sector="1")]
    # A part below its total proves nothing while the other part is missing.
    open_ = [observation("101011001", "2024-03", 5, sector="9"), observation("101011001", "2024-03", 4, sector="1")]
    found = analysis.approval_totals_check(spark, landed(approval_obs=full + partial + open_)).orderBy("month").collect()
    assert [(r.dimension, r.sector, r.month, r.finding, r.total, r.parts_sum, r.n_parts, r.difference) for r in found] == [
        ("sector", "9", "2024-01", "unequal", 10.0, 9.0, 2, 1.0), ("sector", "9", "2024-02", "exceeded", 5.0, 7.0, 1, -2.0)]


def test_outliers_are_judged_by_earlier_months_only(spark, landed):
    months = [f"{2022 + i // 12}-{i % 12 + 1:02}" for i in range(14)]
    values = [10, 12] * 6 + [60, 11]
    found = analysis.approval_outliers_report(
        spark, landed(approval_obs=[observation("1", m, v) for m, v in zip(months, values)])).collect()
    assert [(r.month, r.usual, r.spread, r.distance, r.n_earlier) for r in found] == [("2023-01", 11.0, 1.0, 49.0, 12)]


def test_larger_areas_count_silent_small_areas(spark, landed):
    rows = [observation("101011001", "2024-01", 2), observation("101011002", "2024-02", 3), observation("101021007", "2024-02", 4)]
    found = analysis.regional_approvals_rollup(spark, landed(approval_obs=rows)).orderBy("region", "month").collect()
    assert [(r.region_type, r.region, r.month, r.dwelling_units, r.n_areas, r.n_reporting) for r in found] == [
        ("SA4", "101", "2024-01", 2.0, 3, 1), ("SA4", "101", "2024-02", 7.0, 3, 2),
        ("SA3", "10101", "2024-01", 2.0, 2, 1), ("SA3", "10101", "2024-02", 3.0, 2, 1),
        ("SA3", "10102", "2024-01", None, 1, 0), ("SA3", "10102", "2024-02", 4.0, 1, 1)]


def test_seasonal_pattern_is_taken_out(spark, landed):
    months = [f"{2020 + i // 12}-{i % 12 + 1:02}" for i in range(36)]
    rows = [observation("1", m, 100 + i + (22 if m.endswith("-12") else -2), region_type="STE") for i, m in enumerate(months)]
    found = analysis.seasonally_adjusted_approvals(spark, landed(approval_obs=rows)).filter("measure = 'dwelling_units'").orderBy("month").collect()
    assert [r.adjusted for r in found] == pytest.approx([100 + i for i in range(36)])
    assert [r.trend for r in found if r.trend is not None] == pytest.approx([106 + i for i in range(24)])
    assert sum(r.pattern for r in found[:12]) == pytest.approx(0)


def test_forecast_follows_the_season_and_needs_two_years(spark, landed):
    months = [f"{2020 + i // 12}-{i % 12 + 1:02}" for i in range(36)]
    rows = [observation("101011001", m, 30 if m.endswith("-06") else 10) for m in months]
    rows += [observation("101011002", m, 5) for m in months[-23:]]
    folder = landed(approval_obs=rows)
    found = analysis.small_area_forecast(spark, folder).orderBy("month").collect()
    assert [(r.region, r.month) for r in found] == [("101011001", f"2023-{m:02}") for m in range(1, 13)]
    assert max(found, key=lambda r: r.forecast).month == "2023-06"
    earlier = analysis.small_area_forecast(spark, folder, until="2021-12").agg({"month": "min"}).first()
    assert earlier[0] == "2022-01"


def test_labels_become_the_least_code_that_carries_them(spark):
    resolved = spark.createDataFrame([("REGION", "1", "North"), ("REGION", "101", "North"), ("BUILDING_TYPE", "120", "Flats"),
                                      ("BUILDING_TYPE", "110", "Flats")], "dimension string, code string, label string")
    table = spark.createDataFrame([("North", "Flats", "Total Work", "Total Sector"), ("Total (State)", "Total", "Other", "Total Sector")],
                                  "region string, building_type string, work_type string, sector string")
    found = facts.with_codes(table, resolved).select("region", "building_type", "work_type", "sector").collect()
    assert sorted(map(tuple, found)) == [("1", "110", "TOT", "9"), ("AUS", "TOT", "Other", "9")]
