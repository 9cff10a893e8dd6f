"""Shared pieces of the jobs: output folders and the monthly/quarterly slices."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from statcube.session import run_dir
from statcube.sources.sinks import write_csv, write_table


@dataclass
class JobOutput:
    """Where one run of a job wrote its tables."""

    folder: str
    tables: dict[str, str] = field(default_factory=dict)


def output(spark: SparkSession, job: str, out_root: str | None = None) -> JobOutput:
    return JobOutput(run_dir(spark, job, out_root))


def save_result(spark: SparkSession, df: DataFrame, out: JobOutput, name: str = "result",
                partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as a Parquet table of the run and return the table read back.

    Reading back cuts the lineage: consumers of the result never recompute
    the job, and a lost executor costs only the reread of its files.
    """
    path = f"{out.folder}/{name}"
    write_table(df, path, partition_by)
    out.tables[name] = path
    # The declared schema keeps partition columns as written (no type inference).
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def save_csv(df: DataFrame, out: JobOutput, name: str = "csv", sort_by: Sequence[str] = (),
             headers: Mapping[str, str] | None = None) -> str:
    path = f"{out.folder}/{name}"
    write_csv(df, path, sort_by, headers)
    out.tables[name] = path
    return path
