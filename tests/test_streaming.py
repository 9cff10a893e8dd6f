"""Streams and incremental batches end equal to the batch jobs, whatever the
arrival order, batch split or restarts."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

import support
from statcube.operators.revisions import version_table
from statcube.plans import approvals
from statcube.sources.schemas import APPROVAL_OBS


def rows(df, columns=None):
    return sorted(map(tuple, df.select(*(columns or df.columns)).collect()))


@pytest.fixture(scope="module")
def landing(spark, tmp_path_factory):
    """The smallest approvals table split into shuffled files, one per arrival."""
    base = os.path.join(support.data_root(), "sf0.001")
    folder = tmp_path_factory.mktemp("landing")
    obs = spark.read.parquet(f"{base}/approval_obs.parquet")
    for i, part in enumerate(obs.randomSplit([1.0] * 4, seed=11)):
        part.orderBy(F.rand(i)).coalesce(1).write.parquet(str(folder / f"arrival{i}"))
    flat = folder / "flat"
    flat.mkdir()
    for i, src in enumerate(sorted(folder.glob("arrival*/*.parquet"))):
        (flat / f"approval_obs_{3 - i}.parquet").write_bytes(src.read_bytes())
    return base, str(flat)


def landed(message, value, landed_at, building_type="100", region="AUS", period="2024-01"):
    """An approvals row made up for the test."""
    at = dt.datetime.fromisoformat(landed_at)
    return dict(message_id=message, dataflow="BA_SA2", measure="1", sector="9", work_type="TOT", building_type=building_type,
                region_type="AUS", region=region, freq="M", time_period=period, obs_value=value, obs_status=None,
                obs_comment=None, prepared_at=dt.datetime(2024, 3, 1), landed_at=at)


def write(spark, rows, path):
    spark.createDataFrame([tuple(r[f.name] for f in APPROVAL_OBS) for r in rows], APPROVAL_OBS).coalesce(1).write.parquet(path)


def test_wide_periods_keep_every_building_type(spark, tmp_path):
    folder = str(tmp_path / "in")
    write(spark, [landed(1, 5.0, "2024-03-02"), landed(1, 6.0, "2024-03-02", "TOT", period="2024-02")],
          f"{folder}/approval_obs.parquet")
    got = approvals.approvals_wide_periods(spark, folder).collect()
    assert {r.building_type: r["values"] for r in got} == {
        "100": {"2024-01": 5.0, "2024-02": None}, "TOT": {"2024-01": None, "2024-02": 6.0}}


def obs_of(spark, *rows):
    return spark.createDataFrame([tuple(r[f.name] for f in APPROVAL_OBS) for r in rows], APPROVAL_OBS)
