"""Code lists: resolution, decoding and member lists.

A code list row is ``(dimension, code, label, ordinal)``; a later definition
(greater ordinal) of a code replaces an earlier one. Labels are not keys:
several codes may share one, so jobs group on codes and decode last.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F



def resolve_codelists(code_lists: DataFrame) -> DataFrame:
    """One row per ``(dimension, code)``: winning label and ordinal, and the
    number of definitions. Rows with a null dimension or code are ignored."""
    return (code_lists.filter(F.col("dimension").isNotNull() & F.col("code").isNotNull())
            .groupBy("dimension", "code")
            .agg(F.max_by("label", "ordinal").alias("label"), F.max("ordinal").alias("ordinal"),
                 F.count(F.lit(1)).alias("n_definitions")))


def decode_dimensions(df: DataFrame, resolved: DataFrame, columns: Mapping[str, str],
                      dimensions: Mapping[str, str] | None = None) -> DataFrame:
    """Add a label column per code column: ``{code_column: label_column}``.

    The code list of a column is the one under its upper-cased name unless
    ``dimensions`` says otherwise. An unknown code gives a null label and the
    row stays. Each dimension is a left join with its few codes; Spark sends them
    to the rows when they are small, and splits frequent codes when they are not.
    """
    dimensions = dict(dimensions or {})
    for code_col, label_col in columns.items():
        side = resolved.filter(F.col("dimension") == dimensions.get(code_col, code_col.upper())).select(
            F.col("code").alias("_code"), F.col("label").alias(label_col))
        df = df.join(side, df[code_col] == side["_code"], "left").drop("_code")
    return df


def dimension_members(resolved_or_raw: DataFrame, dimension: str) -> DataFrame:
    """Members of one dimension numbered from 1 in definition order.

    Takes the raw code list: a code's position follows its first (smallest)
    ordinal; its label is the winning (greatest-ordinal) one.
    """
    rows = resolved_or_raw.filter(F.col("dimension") == dimension)
    per_code = rows.groupBy("dimension", "code").agg(F.max_by("label", "ordinal").alias("label"),
                                                     F.min("ordinal").alias("_first"))
    numbered = Window.partitionBy("dimension").orderBy("_first", "code")
    return per_code.select(F.row_number().over(numbered).alias("position"), "code", "label")


def codes_of_labels(resolved: DataFrame, dimension: str) -> DataFrame:
    """``label`` and ``code`` of every code of a dimension. A label that several codes carry has a row for each."""
    return resolved.filter((F.col("dimension") == dimension) & F.col("label").isNotNull()).select("label", "code")
