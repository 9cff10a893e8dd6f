"""What the operators share: reading a table and writing one that later steps reread."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from statcube.session import run_dir
from statcube.sources.tables import table_path


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of ``folder``, with the columns that it has."""
    return spark.read.parquet(table_path(folder, name))


def stored(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` to a new folder of the shared file system and read it back.

    Later steps start from the written rows: they do not repeat the work, and
    the loss of an executor costs none of it.
    """
    path = f"{run_dir(df.sparkSession, name)}/rows"
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)
