"""Large tables: rows are dealt to bounded tasks before Spark sorts or collects them."""

import datetime as dt
import re

import pytest

from statcube.operators import revisions
from statcube.operators.revisions import spread
from statcube.plans import analysis, observations
from statcube.sources.schemas import APPROVAL_OBS, CODE_LISTS, DOWNLOAD_RUNS, LANDED_MESSAGES, WORKBOOK_CELLS


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Approvals of one series, made up for the test; the other tables are empty."""
    base = str(tmp_path_factory.mktemp("sizes"))
    at = dt.datetime(2024, 3, 1)
    rows = [dict(message_id=1, dataflow="BA_SA2", measure="1", sector="9", work_type="TOT", building_type="TOT", region_type="SA2",
                 region="100000001", freq="M", time_period=f"{2022 + i // 12}-{i % 12 + 1:02}", obs_value=900.0 if i == 20 else float(i % 5),
                 obs_status=None, obs_comment=None, prepared_at=at, landed_at=at) for i in range(24)]
    spark.createDataFrame([tuple(r[f.name] for f in APPROVAL_OBS) for r in rows], APPROVAL_OBS).write.parquet(f"{base}/approval_obs.parquet")
    for name, schema in (("code_lists", CODE_LISTS), ("download_runs", DOWNLOAD_RUNS), ("landed_messages", LANDED_MESSAGES),
                         ("workbook_cells", WORKBOOK_CELLS)):
        spark.createDataFrame([], schema).write.parquet(f"{base}/{name}.parquet")
    return base


def plan(df):
    return df._jdf.queryExecution().toString()


def test_spread_keeps_the_number_of_tasks(spark):
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert spread(spark.range(100), ["id"]).rdd.getNumPartitions() == tasks


def test_spread_adds_tasks_as_rows_grow(spark, monkeypatch):
    monkeypatch.setattr(revisions, "TASK_ROWS", 10)
    rows = spark.range(995)
    assert spread(rows, ["id"]).rdd.getNumPartitions() == 100
    assert spread(rows.limit(1), ["id"], sized_by=rows).rdd.getNumPartitions() == 100


@pytest.mark.parametrize("job, exchanges", [
    (observations.revision_summary_by_release, 1),
    (analysis.regional_approvals_rollup, 2),
    (observations.observation_revisions, 1),
    (analysis.small_area_forecast, 2),
], ids=lambda value: getattr(value, "__name__", None))
def test_jobs_add_tasks_as_observations_grow(spark, folder, monkeypatch, job, exchanges):
    monkeypatch.setattr(revisions, "TASK_ROWS", 1)
    dealt = re.findall(r"Exchange hashpartitioning\(.*, 24\), REPARTITION_BY_NUM", job(spark, folder)._jdf.queryExecution().executedPlan().toString())
    assert len(dealt) == exchanges


def test_outliers_compute_each_median_once(spark, folder):
    report = analysis.approval_outliers_report(spark, folder)
    assert [(r.month, r.obs_value, r.usual, r.spread, r.n_earlier) for r in report.collect()] == [("2023-09", 900.0, 2.0, 1.0, 20)]
    assert report._jdf.queryExecution().optimizedPlan().toString().count("sort_array(") <= 4
