"""Code-list jobs: resolution, conflicts, shared labels and member lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statcube.operators.codelists import dimension_members, resolve_codelists
from statcube.sources import tables


def resolved_code_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    """One label per dimension and code, the later definition winning."""
    resolved = resolve_codelists(tables.code_lists(spark, base_dir))
    return resolved.select("dimension", "code", "label", "ordinal", "n_definitions")


def code_list_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Codes defined more than once: how often, how many distinct labels,
    the winning label and the labels in order of first appearance."""
    cl = tables.code_lists(spark, base_dir).filter(
        F.col("dimension").isNotNull() & F.col("code").isNotNull())
    per_label = cl.groupBy("dimension", "code", "label").agg(
        F.count(F.lit(1)).alias("_n"), F.min("ordinal").alias("_first"), F.max("ordinal").alias("_last"))
    per_code = per_label.groupBy("dimension", "code").agg(
        F.sum("_n").alias("n_definitions"), F.count(F.lit(1)).alias("n_labels"),
        F.max_by("label", "_last").alias("winning_label"),
        F.array_sort(F.collect_list(F.struct("_first", "label"))).alias("_labels"))
    return (per_code.filter(F.col("n_definitions") >= 2)
            .select("dimension", "code", F.col("n_definitions").cast("long"), "n_labels",
                    "winning_label", F.transform("_labels", lambda s: s["label"]).alias("labels")))


def shared_code_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Resolved labels that two or more codes of one dimension share."""
    resolved = resolve_codelists(tables.code_lists(spark, base_dir))
    per_label = resolved.groupBy("dimension", "label").agg(
        F.count(F.lit(1)).alias("n_codes"), F.array_sort(F.collect_list("code")).alias("codes"))
    return per_label.filter(F.col("n_codes") >= 2).select("dimension", "label", "n_codes", "codes")


def building_type_members(spark: SparkSession, base_dir: str) -> DataFrame:
    """Building-type members in code-list order, for downstream joins and menus."""
    return dimension_members(tables.code_lists(spark, base_dir), "BUILDING_TYPE")


def code_list_label_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every label that a code has carried, in definition order.

    One row per unbroken run of definitions with the same label. The label holds from
    ``from_ordinal`` until ``until_ordinal``, where another label replaces it (null: still valid).
    """
    pair = ["dimension", "code"]
    defined = Window.partitionBy(*pair).orderBy("ordinal")
    starts = (F.row_number().over(defined) == 1) | ~F.col("label").eqNullSafe(F.lag("label").over(defined))
    rows = (tables.code_lists(spark, base_dir).filter(F.col("dimension").isNotNull() & F.col("code").isNotNull())
            .withColumn("starts", starts.cast("int"))
            .withColumn("position", F.sum("starts").over(defined.rowsBetween(Window.unboundedPreceding, 0)).cast("int")))
    runs = rows.groupBy(*pair, "position").agg(F.first("label").alias("label"), F.min("ordinal").alias("from_ordinal"),
                                               F.count("*").alias("n_definitions"))
    following = F.lead("from_ordinal").over(Window.partitionBy(*pair).orderBy("position"))
    return runs.select(*pair, "position", "label", "from_ordinal", following.alias("until_ordinal"), "n_definitions")
