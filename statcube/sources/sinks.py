"""Sinks: result tables and CSV folders that read back to the same rows.

CSV text rules: a header line; fields holding a comma, quote or line break
are quoted with quotes doubled; leading and trailing spaces kept; a number is
the shortest plain decimal (no exponent) that reads back to the same double,
with at least one digit after the point; null is an empty field; dates are
``YYYY-MM-DD``. The output is a folder of part files, in key order when a
sort is given.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "lineSep": "\n",
}


def scientific(value: Column) -> Column:
    """A double with the fewest of 15, 16 or 17 digits that read back to it (``1.20000000000000e+01``)."""
    texts = [F.format_string(f"%.{digits - 1}e", value) for digits in (15, 16, 17)]
    # Of 16 digits, the number rounded down can read back where the rounded one does not.
    texts.insert(2, F.regexp_replace(texts[2], ".e", "e"))
    found = F.coalesce(*[F.when(t.try_cast("double") == value, t) for t in texts], texts[-1])
    return F.when(value.isNotNull() & ~F.isnan(value), found)


def plain_decimal(text: Column) -> Column:
    """Scientific text as a plain decimal without superfluous zeros (``12.0``, ``0.0000005``)."""
    parts = F.split(text, "e")
    exponent = parts[1].cast("int")
    digits = F.regexp_replace(F.translate(parts[0], "-.", ""), "(?<=.)0+$", "")
    whole = F.when(exponent < 0, "0").otherwise(F.rpad(digits, exponent + 1, F.lit("0")))
    fraction = F.when(exponent < 0, F.concat(F.repeat(F.lit("0"), -exponent - 1), digits)).otherwise(
        F.substr(digits, exponent + 2))
    sign = F.when(F.startswith(text, F.lit("-")), "-").otherwise("")
    # Infinity has no digits and stays as it is.
    return F.when(F.size(parts) < 2, text).otherwise(
        F.concat(sign, whole, F.lit("."), F.when(fraction == "", "0").otherwise(fraction)))


def as_csv_text(df: DataFrame) -> DataFrame:
    """Render every column as CSV text by the package's rules."""
    numbers = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]
    # One expression for all numbers: a copy for each column would outgrow what Spark can compile.
    texts = F.transform(F.transform(F.array(*[F.col(f"`{n}`").cast("double") for n in numbers]), scientific), plain_decimal)
    packed = df.select("*", (texts if numbers else F.lit(None)).alias("_numbers"))
    cols: list[Column] = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if field.name in numbers:
            cols.append(F.col("_numbers")[numbers.index(field.name)].alias(field.name))
        elif isinstance(field.dataType, T.DateType):
            cols.append(F.date_format(c, "yyyy-MM-dd").alias(field.name))
        elif isinstance(field.dataType, T.StringType):
            cols.append(c)
        else:
            cols.append(c.cast("string").alias(field.name))
    return packed.select(*cols)


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                mode: str = "overwrite") -> None:
    """Write a Parquet result table, optionally partitioned into folders."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_csv(df: DataFrame, path: str, sort_by: Sequence[str] = (),
              headers: Mapping[str, str] | None = None, mode: str = "overwrite") -> None:
    """Write ``df`` as a CSV folder: rows in ``sort_by`` order (nulls last) and
    header names from ``headers`` (column -> presentation name)."""
    if sort_by:
        df = df.orderBy(*[F.col(c).asc_nulls_last() for c in sort_by])
    text = as_csv_text(df)
    if headers:
        text = text.select(*[F.col(f"`{c}`").alias(headers.get(c, c)) for c in text.columns])
    text.write.mode(mode).options(**CSV_OPTIONS).csv(path)


# Reading back: an empty field is null, a quoted empty field ("") the empty
# string; the null marker is set to text that never occurs in a field. A quoted
# field can hold line breaks.
READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\u0000", "multiLine": "true"}


def read_csv_text(spark: SparkSession, path: str, columns: Sequence[str] | None = None,
                  headers: Mapping[str, str] | None = None) -> DataFrame:
    """Read a CSV folder back with every field as text (no type inference).

    ``headers`` maps column names to the presentation names of the file; the
    result uses the column names.
    """
    df = spark.read.options(**READ_OPTIONS).csv(path)
    if headers:
        back = {v: k for k, v in headers.items()}
        df = df.select(*[F.col(f"`{n}`").alias(back.get(n, n)) for n in df.columns])
    if columns:
        df = df.select(*columns)
    return df


def read_csv_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of a CSV folder as written (``row_text``), line breaks within fields included."""
    df = spark.read.options(**READ_OPTIONS).csv(path)
    return df.select(F.to_csv(F.struct("*"), {**CSV_OPTIONS, "emptyValue": '""'}).alias("row_text"))
