"""Hand-computed cases for the operators and column functions."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from statcube.functions import labels, numbers, periods
from statcube.operators import codelists, reshape, revisions, slicing, windows

ERRORS = (PySparkException, Py4JJavaError)


def test_trailing_sum_rows_and_range(spark):
    # Period 5 is absent from the whole input; period 7 holds a null.
    rows = [(p, v) for p, v in [(1, 1.0), (2, 2.0), (3, 3.0), (4, 4.0), (6, 6.0), (7, None),
                                 (8, 8.0), (9, 9.0), (10, 10.0), (11, 11.0)]]
    df = spark.createDataFrame([("s", p, v) for p, v in rows], "s string, p int, v double")
    by_rows = windows.trailing_sum(df, ["s"], ["p"], {"v": "ye"}, 4)
    by_range = windows.trailing_sum(df, ["s"], ["p"], {"v": "ye"}, 4, frame="range")
    got_rows = {r.p: r.ye for r in by_rows.collect()}
    got_range = {r.p: r.ye for r in by_range.collect()}
    assert got_rows == {1: None, 2: None, 3: None, 4: 10.0, 6: 15.0, 7: None, 8: None, 9: None,
                        10: None, 11: 38.0}
    assert got_range == {1: None, 2: None, 3: None, 4: 10.0, 6: None, 7: None, 8: None, 9: None,
                         10: None, 11: 38.0}


def test_trailing_sum_ignores_row_order_and_partitioning(spark):
    data = [("a", p, float(p)) for p in range(1, 30)] + [("b", p, float(-p)) for p in range(1, 30)]
    df = spark.createDataFrame(data, "s string, p int, v double")
    one = windows.trailing_sum(df, ["s"], ["p"], {"v": "ye"}, 12).collect()
    shuffled = windows.trailing_sum(df.repartition(7).orderBy(F.rand(3)), ["s"], ["p"], {"v": "ye"}, 12)
    assert sorted(one) == sorted(shuffled.collect())


@pytest.mark.parametrize("as_of,monthly,quarterly", [
    ("2024-04-30", "feb-2024", "dec-2023"),
    ("2024-08-31", "jun-2024", "mar-2024"),
    ("2024-10-01", "aug-2024", "jun-2024"),
    ("2025-01-15", "nov-2024", "sep-2024"),
])
def test_release_tags(spark, as_of, monthly, quarterly):
    row = spark.range(1).select(
        periods.monthly_release_tag(F.lit(as_of).cast("date")).alias("m"),
        periods.quarterly_release_tag(F.lit(as_of).cast("date")).alias("q")).first()
    assert (row.m, row.q) == (monthly, quarterly)


def test_period_functions(spark):
    row = spark.range(1).select(
        periods.quarter_of_date(F.lit("2024-05-15").cast("date")).alias("ql"),
        periods.quarter_end_of_date(F.lit("2024-05-15").cast("date")).alias("qe"),
        periods.month_end(F.lit("2024-02")).alias("me"),
        periods.month_end(F.lit("2024-13")).alias("bad"),
        periods.quarter_label(F.lit("2024-Q3")).alias("lab"),
        periods.quarter_end_of_period(F.lit("2024-Q4")).alias("qend"),
        periods.serial_to_date(F.lit(45000)).alias("serial")).first()
    assert row.ql == "2024Q2"
    assert row.qe == dt.date(2024, 6, 30)
    assert row.me == dt.date(2024, 2, 29)
    assert row.bad is None
    assert row.lab == "2024Q3"
    assert row.qend == dt.date(2024, 12, 31)
    assert row.serial == dt.date(2023, 3, 15)


def test_header_split_and_clean(spark):
    df = spark.createDataFrame([("a ;  b ;  c ;",), ("a;b",), ("\tx ;\ty;",)], "h string")
    parts = df.select(*[p.alias(f"f{i}") for i, p in enumerate(labels.split_header("h", 3))]).collect()
    assert tuple(parts[0]) == ("a", "b", "c")
    assert tuple(parts[1]) == ("a", "b", None)
    assert tuple(parts[2]) == ("x", "y", "")


def test_replace_labels_whole_value_only(spark):
    df = spark.createDataFrame([("Total (Type of Building)",), ("x Total (Type of Building)",)], "v string")
    out = [r[0] for r in df.select(labels.replace_labels("v", labels.BUILDING_TYPE_TOTAL)).collect()]
    assert out == ["Total", "x Total (Type of Building)"]


def test_cast_measure_strict_and_lenient(spark):
    df = spark.createDataFrame([("12.5",), (" 7 ",), ("..",), (None,)], "t string")
    lenient = [r[0] for r in df.select(numbers.cast_measure("t", strict=False)).collect()]
    assert lenient == [12.5, 7.0, None, None]
    with pytest.raises(ERRORS):
        df.select(numbers.cast_measure("t", strict=True)).collect()


def test_pivot_measures_strict_on_duplicate_cell(spark):
    df = spark.createDataFrame([("s", "1", 1.0), ("s", "1", 2.0), ("s", "2", 3.0)],
                               "s string, measure string, obs_value double")
    with pytest.raises(ERRORS):
        reshape.pivot_measures(df, ["s"], {"1": "a", "2": "b"}).collect()
    same = spark.createDataFrame([("s", "1", 1.0), ("s", "1", 1.0)], "s string, measure string, obs_value double")
    assert reshape.pivot_measures(same, ["s"], {"1": "a"}).first().a == 1.0


def test_current_observations_tie_break(spark):
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    # Made-up releases of one key: the latest release wins, then landing, then
    # message, then the greater value with null lowest; NaN counts as null.
    rows = [("k", t1, t1, 1, 5.0), ("k", t2, t2, 2, None), ("k", t2, t2, 2, 3.0), ("k", t2, t2, 2, float("nan")),
            ("j", t1, t1, 1, float("nan"))]
    df = spark.createDataFrame(rows, "key string, prepared_at timestamp, landed_at timestamp, "
                                     "message_id long, obs_value double")
    cur = {r.key: r for r in revisions.current_with_counts(df, ["key"]).collect()}
    assert cur["k"].obs_value == 3.0 and cur["k"].n_rows == 4 and cur["k"].n_versions == 3
    assert cur["j"].obs_value is None and cur["j"].n_versions == 1


def test_version_tables_combine_like_one_pass(spark):
    t = [dt.datetime(2024, m, 1) for m in range(1, 4)]
    rows = [("k", t[i % 3], t[i % 3], i, float(i % 2)) for i in range(12)]
    schema = "key string, prepared_at timestamp, landed_at timestamp, message_id long, obs_value double"
    df = spark.createDataFrame(rows, schema)
    whole = revisions.current_with_counts(df, ["key"]).collect()
    a, b = df.filter("message_id < 5"), df.filter("message_id >= 5")
    merged = revisions.combine_versions(revisions.version_table(a, ["key"]).unionByName(
        revisions.version_table(b, ["key"])), ["key"])
    assert revisions.merge_versions(merged, ["key"]).collect() == whole


def test_decode_keeps_unknown_codes_and_last_definition_wins(spark):
    # Made-up code list: code "1" defined twice, "3" unknown.
    cl = spark.createDataFrame([("REGION", "1", "old", 0), ("REGION", "1", "new", 5), ("REGION", "2", "Two", 1)],
                               "dimension string, code string, label string, ordinal long")
    df = spark.createDataFrame([("1",), ("2",), ("3",)], "region string")
    out = {r.region: r.region_label for r in codelists.decode_dimensions(
        df, codelists.resolve_codelists(cl), {"region": "region_label"}).collect()}
    assert out == {"1": "new", "2": "Two", "3": None}


def test_densify_gives_every_series_every_period(spark):
    cells = spark.createDataFrame([("a", "2024-01", 1.0), ("b", "2024-03", 2.0)], "s string, m string, v double")
    grid = reshape.densify(cells, ["s"], "m").collect()
    assert sorted((r.s, r.m, r.v) for r in grid) == [
        ("a", "2024-01", 1.0), ("a", "2024-03", None), ("b", "2024-01", None), ("b", "2024-03", 2.0)]


def test_pivot_periods_then_unpivot_equals_densify(spark):
    cells = spark.createDataFrame([("a", "p1", 1.0), ("b", "p2", 2.0), ("b", "p3", None)],
                                  "s string, m string, v double")
    wide = reshape.pivot_periods(cells, ["s"], "m", "v", reshape.period_list(cells, "m"))
    back = reshape.unpivot_map(wide, ["s"], "values", "m", "v").collect()
    dense = reshape.densify(cells, ["s"], "m").select("s", "m", "v").collect()
    assert sorted(back) == sorted(dense)


def test_slice_by_key(spark):
    df = spark.createDataFrame([("1", "TOT"), ("2", "110"), ("1", "120")], "measure string, building_type string")
    assert slicing.slice_by_key(df, ".", ["measure", "building_type"]).count() == 3
    assert slicing.slice_by_key(df, ".TOT+110", ["measure", "building_type"]).count() == 2
    assert slicing.slice_by_key(df, "1.TOT+110", ["measure", "building_type"]).count() == 1
    with pytest.raises(ValueError):
        slicing.slice_by_key(df, "1", ["measure", "building_type"])
