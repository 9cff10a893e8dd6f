"""Readers of the landed Parquet tables, under declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from statcube.sources.schemas import TABLES


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read landed table ``name`` from ``base_dir`` with its declared schema.

    Filters and projections applied afterwards reach the Parquet scan
    (``PushedFilters`` / ``ReadSchema`` in the plan), so callers select only
    the columns they need; wide text columns such as footnotes are never read
    unless a job asks for them.
    """
    return spark.read.schema(TABLES[name]).parquet(table_path(base_dir, name))


def approval_obs(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "approval_obs")


def activity_obs(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "activity_obs")


def workbook_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "workbook_cells")


def landed_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "landed_messages")


def code_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "code_lists")


def download_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "download_runs")
