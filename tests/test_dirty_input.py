"""Jobs on small made-up tables with faults that landed data can have."""

import datetime as dt

import pytest
from pyspark.errors import PySparkException

from statcube.operators.codelists import decode_dimensions, resolve_codelists
from statcube.plans import workbooks
from statcube.sources.schemas import ACTIVITY_OBS


def activity_row(period, value, measure="M1"):
    at = dt.datetime(2024, 3, 1)
    row = dict(message_id=1, dataflow="BUILDING_ACTIVITY", measure=measure, region="1", price_adj="CUR", bld_work_type="TOT",
               sector_own="9", type_bldg="TOT", tsest="10", freq="Q", time_period=period, obs_value=value,
               prepared_at=at, landed_at=at)
    return tuple(row[f.name] for f in ACTIVITY_OBS)


def workbook(spark, serials):
    cells = [("a", "Data1", 1, 2, "Demolitions; Houses; Victoria;")]
    for i, serial in enumerate(serials):
        cells += [("a", "Data1", 11 + i, 1, str(serial)), ("a", "Data1", 11 + i, 2, "5")]
    downloads = spark.createDataFrame([("a", dt.date(2024, 1, 1))], "path string, as_of date")
    return workbooks.workbook_quarterly(spark.createDataFrame(cells, "path string, sheet string, row int, col int, cell string"),
                                        downloads, workbooks.DEMOLITIONS)[0]


def test_two_dates_in_one_quarter_fail(spark):
    # Day serials of 2023-03-01 and 2023-06-01, then of two days in March.
    assert workbook(spark, [44986, 45078]).count() == 2
    with pytest.raises(PySparkException, match="two values for one series-quarter"):
        workbook(spark, [44986, 44987]).collect()


def test_decoding_keeps_rows_of_unknown_codes(spark):
    lists = spark.createDataFrame([("REGION", "1", "Old", 1), ("REGION", "1", "New", 2), ("SECTOR", "1", "Private", 3)],
                                  "dimension string, code string, label string, ordinal long")
    rows = spark.createDataFrame([("1", "1"), ("2", None)], "region string, sector string")
    got = decode_dimensions(rows, resolve_codelists(lists), {"region": "state", "sector": "owner"})
    assert sorted(map(tuple, got.collect())) == [("1", "1", "New", "Private"), ("2", None, None, None)]
