"""Observation-level jobs: current tables, revision and quality reports,
ingest with quarantine, key slices and period dimensions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statcube.functions.numbers import nan_to_null
from statcube.functions.periods import (MONTH_PATTERN, QUARTER_PATTERN, month_end, month_index,
                                        period_end, period_label, quarter_end_of_period,
                                        quarter_label)
from statcube.functions.labels import strip_edges
from statcube.operators.revisions import current_observations, merge_versions, spread, version_table
from statcube.operators.slicing import slice_by_key
from statcube.plans.approvals import NEW_VINTAGE, OLD_VINTAGE
from statcube.plans.common import output, save_result
from statcube.sources import tables
from statcube.sources.schemas import (ACTIVITY_DIMENSIONS, ACTIVITY_KEY, APPROVAL_DIMENSIONS,
                                      APPROVAL_KEY)

APPROVAL_CURRENT_COLUMNS = [*APPROVAL_KEY, "obs_value", "obs_status", "prepared_at", "landed_at",
                            "message_id", "n_versions", "n_rows"]
ACTIVITY_CURRENT_COLUMNS = [*ACTIVITY_KEY, "obs_value", "prepared_at", "landed_at", "message_id",
                            "n_versions", "n_rows"]


# --- current tables -------------------------------------------------------

def approval_versions(obs: DataFrame) -> DataFrame:
    """Version table of approvals: one row per key and distinct (release, value)."""
    cols = [*APPROVAL_KEY, "obs_value", "obs_status", "prepared_at", "landed_at", "message_id"]
    return version_table(obs.select(*cols), APPROVAL_KEY, ["obs_status"])


def current_approval_table(versions: DataFrame) -> DataFrame:
    return merge_versions(versions, APPROVAL_KEY, ["obs_status"]).select(*APPROVAL_CURRENT_COLUMNS)


def current_approval_observations(spark: SparkSession, base_dir: str,
                                  out_root: str | None = None) -> DataFrame:
    """Latest revision of every approvals observation, with version and row counts.

    Writes the version history (every distinct release and value of a key)
    and the keyed current table derived from it.
    """
    out = output(spark, "current_approval_observations", out_root)
    versions = save_result(spark, approval_versions(tables.approval_obs(spark, base_dir)), out, "history")
    return save_result(spark, current_approval_table(versions), out, "current")


def activity_versions(obs: DataFrame) -> DataFrame:
    cols = [*ACTIVITY_KEY, "obs_value", "prepared_at", "landed_at", "message_id"]
    return version_table(obs.select(*cols), ACTIVITY_KEY)


def current_activity_table(versions: DataFrame) -> DataFrame:
    return merge_versions(versions, ACTIVITY_KEY).select(*ACTIVITY_CURRENT_COLUMNS)


def current_activity_observations(spark: SparkSession, base_dir: str,
                                  out_root: str | None = None) -> DataFrame:
    """Latest revision of every activity observation, with version and row counts."""
    out = output(spark, "current_activity_observations", out_root)
    versions = save_result(spark, activity_versions(tables.activity_obs(spark, base_dir)), out, "history")
    return save_result(spark, current_activity_table(versions), out, "current")


# An instant: the offset makes it independent of the session time zone.
DEFAULT_CUTOFF = "2023-12-31T23:59:59Z"


def approvals_as_known_at(spark: SparkSession, base_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Approvals observations as known at ``cutoff``: only rows landed at or
    before it count, and the latest of those is each key's value."""
    obs = tables.approval_obs(spark, base_dir)
    known = obs.filter(F.col("landed_at") <= F.lit(cutoff).cast("timestamp"))
    cur = current_observations(
        known.select(*APPROVAL_KEY, "obs_value", "prepared_at", "landed_at", "message_id"), APPROVAL_KEY)
    return cur.select(*APPROVAL_KEY, "obs_value", "prepared_at", "landed_at")


# --- revision and duplicate reports ---------------------------------------

def observation_duplicates_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Observation keys that arrive more than once: plain repeats, revisions
    (several releases) or conflicts (two values in one release)."""
    versions = approval_versions(tables.approval_obs(spark, base_dir))
    per_key = versions.groupBy(*APPROVAL_KEY).agg(
        F.sum("n").alias("n_rows"),
        # Sets of one key's releases and values are small; counting two columns distinct would triple the rows.
        F.size(F.collect_set("prepared_at")).cast("long").alias("n_releases"),
        (F.size(F.collect_set("obs_value")) + F.max(F.when(F.col("obs_value").isNull(), 1).otherwise(0))
         ).cast("long").alias("n_values"),
        F.count(F.lit(1)).alias("_n_versions"))
    kind = (F.when(F.col("_n_versions") > F.col("n_releases"), "conflict")
            .when(F.col("n_releases") > 1, "revision").otherwise("repeat"))
    return (per_key.filter(F.col("n_rows") > 1)
            .select(*APPROVAL_KEY, F.col("n_rows").cast("long"), "n_releases", "n_values", kind.alias("kind")))


def observation_revisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """How observations changed between their first and latest release."""
    versions = approval_versions(tables.approval_obs(spark, base_dir))
    latest = F.struct("prepared_at", "landed_at", "message_id", "obs_value")
    earliest = F.struct((-F.unix_micros("prepared_at")).alias("p"), "landed_at", "message_id", "obs_value")
    per_key = versions.groupBy(*APPROVAL_KEY).agg(
        F.count_distinct("prepared_at").alias("n_releases"),
        F.max_by("obs_value", earliest).alias("first_value"),
        F.max_by("obs_value", latest).alias("latest_value"))
    return (per_key.filter(F.col("n_releases") >= 2)
            .select(*APPROVAL_KEY, "n_releases", "first_value", "latest_value",
                    (F.col("latest_value") - F.col("first_value")).alias("revision")))


def revision_summary_by_release(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much each approvals release revised what earlier releases said.

    Per observation key, each release's value is that of its latest row
    (landing, then message, then the greater value); a key's revision at a
    release is its value minus its value at the key's previous release. One
    row per dataflow and release: observations it carried, how many had an
    earlier release, how many of those changed (null counting as a value) and
    the mean absolute revision.
    """
    versions = approval_versions(tables.approval_obs(spark, base_dir))
    per_release = versions.groupBy(*APPROVAL_KEY, "prepared_at").agg(
        F.max_by("obs_value", F.struct("landed_at", "message_id", "obs_value")).alias("value"))
    w = Window.partitionBy(*APPROVAL_KEY).orderBy("prepared_at")
    stepped = per_release.select("dataflow", "prepared_at", "value",
                                 F.lag("value").over(w).alias("previous"),
                                 (F.row_number().over(w) > 1).alias("has_previous"))
    changed = F.col("has_previous") & ~F.col("value").eqNullSafe(F.col("previous"))
    return stepped.groupBy("dataflow", "prepared_at").agg(
        F.count(F.lit(1)).alias("n_observations"),
        F.count(F.when(F.col("has_previous"), 1)).alias("n_repeated"),
        F.count(F.when(changed, 1)).alias("n_revised"),
        F.avg(F.abs(F.col("value") - F.col("previous"))).alias("mean_abs_revision"))


def vintage_overlap_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Series-months present in both vintages; an empty result means the
    vintages can be joined into one history. Use :func:`require_empty` to stop
    dependent jobs."""
    obs = tables.approval_obs(spark, base_dir).select("dataflow", *APPROVAL_DIMENSIONS, "time_period")
    counts = spread(obs, [*APPROVAL_DIMENSIONS, "time_period"]).groupBy(*APPROVAL_DIMENSIONS, "time_period").agg(
        F.count(F.when(F.col("dataflow") == OLD_VINTAGE, 1)).alias("n_old"),
        F.count(F.when(F.col("dataflow") == NEW_VINTAGE, 1)).alias("n_new"))
    return counts.filter((F.col("n_old") > 0) & (F.col("n_new") > 0))


def require_empty(report: DataFrame, what: str) -> None:
    """Fail if a blocking report has any row."""
    if report.limit(1).count() > 0:
        raise RuntimeError(f"{what}: blocking rows found")


def _month_label(index: Column) -> Column:
    return F.format_string("%04d-%02d", F.floor(index / 12).cast("int"), (index % 12 + 1).cast("int"))


def series_gaps_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Series with months missing between their first and last observed month."""
    series = list(APPROVAL_DIMENSIONS)
    obs = tables.approval_obs(spark, base_dir).select(*series, "time_period")
    months = spread(obs.select(*series, month_index("time_period").alias("m")).filter(F.col("m").isNotNull()), series).distinct()
    w = Window.partitionBy(*series).orderBy("m")
    prev = F.lag("m").over(w)
    stepped = months.withColumn("_gap_from", F.when(F.col("m") - prev > 1, prev + 1))
    per_series = stepped.groupBy(*series).agg(
        F.min("m").alias("_first"), F.max("m").alias("_last"), F.count(F.lit(1)).alias("_n"),
        F.min("_gap_from").alias("_first_missing"))
    n_missing = (F.col("_last") - F.col("_first") + 1 - F.col("_n")).cast("long")
    return (per_series.filter(n_missing > 0)
            .select(*series, _month_label(F.col("_first")).alias("first_month"),
                    _month_label(F.col("_last")).alias("last_month"), n_missing.alias("n_missing"),
                    _month_label(F.col("_first_missing")).alias("first_missing")))


def approval_series_catalogue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every approvals series with its span, month count, null count and vintages."""
    series = list(APPROVAL_DIMENSIONS)
    obs = tables.approval_obs(spark, base_dir).select(
        *APPROVAL_KEY, "obs_value", "prepared_at", "landed_at", "message_id")
    cur = current_observations(spread(obs, series), APPROVAL_KEY)
    best = F.max(F.struct("prepared_at", "landed_at", "message_id", "obs_value"))
    per_month = cur.groupBy(*series, "time_period").agg(
        best.alias("_b"), F.collect_set("dataflow").alias("_flows"))
    return per_month.groupBy(*series).agg(
        F.min("time_period").alias("first_month"), F.max("time_period").alias("last_month"),
        F.count(F.lit(1)).alias("n_months"),
        F.count(F.when(F.col("_b.obs_value").isNull(), 1)).alias("n_null"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("_flows")))).alias("dataflows"))


# Relative standard deviation of the distinct-series sketch: well inside the
# 3% error the sizing report allows.
SERIES_SKETCH_RSD = 0.005


def approx_distinct_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct series per dataflow and region type (HyperLogLog++),
    with the exact row count, to size grids and pivots before running them."""
    codes = ["measure", "sector", "work_type", "building_type", "region", "freq"]
    obs = tables.approval_obs(spark, base_dir).select("dataflow", "region_type", *codes)
    # Null codes count as a value of their own, distinct from any text.
    ident = F.concat_ws("\u0001", *[F.coalesce(F.col(c), F.lit("\u0000")) for c in codes])
    return obs.groupBy("dataflow", "region_type").agg(
        F.approx_count_distinct(ident, SERIES_SKETCH_RSD).cast("double").alias("n_series"),
        F.count(F.lit(1)).alias("n_rows"))


# --- key slices ------------------------------------------------------------

APPROVAL_KEY_DIMENSIONS = [*APPROVAL_DIMENSIONS, "freq"]
DEFAULT_SLICE = ("BA_SA2", "...TOT+110.AUS+STE..M")


def slice_observations_by_key(spark: SparkSession, base_dir: str, dataflow: str = DEFAULT_SLICE[0],
                              key: str = DEFAULT_SLICE[1]) -> DataFrame:
    """Rows of one dataflow matching a dotted series key, unchanged, repeats
    kept: the source service's answer, evaluated over the landed table."""
    obs = tables.approval_obs(spark, base_dir).filter(F.col("dataflow") == dataflow)
    return slice_by_key(obs, key, APPROVAL_KEY_DIMENSIONS).select(
        "message_id", "dataflow", *APPROVAL_DIMENSIONS, "freq", "time_period", "obs_value",
        "prepared_at", "landed_at")


# --- period dimensions -----------------------------------------------------

def period_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every (frequency, period) used by the observation tables with its
    presentation label, period end and row count."""
    periods = (tables.approval_obs(spark, base_dir).select("freq", "time_period")
               .unionByName(tables.activity_obs(spark, base_dir).select("freq", "time_period")))
    counted = periods.groupBy("freq", "time_period").agg(F.count(F.lit(1)).alias("n_rows"))
    return counted.select("freq", "time_period", period_label("freq", "time_period").alias("label"),
                          period_end("freq", "time_period").alias("period_end"), "n_rows")


def month_end_calendar(spark: SparkSession, base_dir: str, start: str = "1955-06",
                       end: str = "2024-12") -> DataFrame:
    """Month-end calendar covering ``start``..``end`` and every month of the
    approval and activity tables, without gaps."""
    appr = tables.approval_obs(spark, base_dir).select(strip_edges("time_period").alias("p"))
    act = tables.activity_obs(spark, base_dir).select(strip_edges("time_period").alias("p"))
    m_appr = appr.select(F.when(F.col("p").rlike(MONTH_PATTERN), month_index("p")).alias("m"))
    # A quarter counts as its last month.
    m_act = act.select(F.when(F.col("p").rlike(QUARTER_PATTERN),
                              F.substring("p", 1, 4).cast("int") * 12
                              + F.substring("p", 7, 1).cast("int") * 3 - 1).alias("m"))
    lo, hi = month_index(F.lit(start)), month_index(F.lit(end))
    bounds = m_appr.unionByName(m_act).agg(
        F.least(F.min("m"), lo).alias("lo"), F.greatest(F.max("m"), hi).alias("hi"))
    months = bounds.select(F.explode(F.sequence(F.coalesce("lo", lo), F.coalesce("hi", hi))).alias("m"))
    label = _month_label(F.col("m"))
    first = F.make_date(F.floor(F.col("m") / 12).cast("int"), (F.col("m") % 12 + 1).cast("int"), F.lit(1))
    return months.select(label.alias("month"), F.last_day(first).alias("month_end"),
                         F.concat(F.year(first).cast("string"), F.lit("Q"),
                                  F.quarter(first).cast("string")).alias("quarter"))


# --- code checks -------------------------------------------------------------

def _dimension_codes(df: DataFrame, source: str, columns: Sequence[str]) -> DataFrame:
    """(source, dimension, code) per row and dimension column, nulls dropped."""
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c.upper()).alias("dimension"), F.col(c).alias("code")) for c in columns
    ])).alias("_d")).select("_d.*")
    return (stacked.filter(F.col("code").isNotNull()).groupBy("dimension", "code")
            .agg(F.count(F.lit(1)).alias("n_rows")).withColumn("source", F.lit(source)))


def unknown_codes_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dimension codes used in the observation tables with no code-list entry."""
    appr = _dimension_codes(tables.approval_obs(spark, base_dir), "approval_obs",
                            [*APPROVAL_DIMENSIONS, "freq"])
    act = _dimension_codes(tables.activity_obs(spark, base_dir), "activity_obs",
                           [*ACTIVITY_DIMENSIONS, "freq"])
    known = tables.code_lists(spark, base_dir).select("dimension", "code").distinct()
    used = appr.unionByName(act)
    return (used.join(known, ["dimension", "code"], "left_anti")
            .select("source", "dimension", "code", "n_rows"))


# --- ingest with quarantine ------------------------------------------------

def _missing(columns: Sequence[str]) -> Column:
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.col(c).isNull() | (F.col(c) == "")
    return cond


def approval_problem(df: DataFrame) -> Column:
    """Why an approvals row is bad, or null: the first of missing_code,
    bad_freq and bad_period that applies."""
    codes = ["dataflow", *APPROVAL_DIMENSIONS]
    return (F.when(_missing(codes), "missing_code")
            .when(F.coalesce(F.col("freq") != "M", F.lit(True)), "bad_freq")
            .when(~F.coalesce(F.col("time_period").rlike(MONTH_PATTERN), F.lit(False)), "bad_period"))


def activity_problem(df: DataFrame) -> Column:
    return (F.when(_missing(ACTIVITY_DIMENSIONS), "missing_code")
            .when(F.coalesce(F.col("freq") != "Q", F.lit(True)), "bad_freq")
            .when(~F.coalesce(F.col("time_period").rlike(QUARTER_PATTERN), F.lit(False)), "bad_period"))


APPROVAL_INGEST_COLUMNS = ["message_id", "dataflow", *APPROVAL_DIMENSIONS, "time_period", "obs_value",
                           "obs_status", "obs_comment", "prepared_at", "landed_at"]
ACTIVITY_INGEST_COLUMNS = ["message_id", "dataflow", *ACTIVITY_DIMENSIONS, "time_period", "obs_value",
                           "prepared_at", "landed_at"]


def marked_approvals(obs: DataFrame) -> DataFrame:
    """Distinct landed approvals rows, each with the ``reason`` it is bad (or null)."""
    distinct = spread(obs, APPROVAL_KEY).distinct()
    return distinct.withColumn("reason", approval_problem(distinct))


def split_approvals(marked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows, quarantined rows with ``reason``) of marked approvals rows."""
    good = (marked.filter(F.col("reason").isNull())
            .withColumn("obs_value", nan_to_null("obs_value"))
            .withColumn("period_end", month_end("time_period"))
            .select(*APPROVAL_INGEST_COLUMNS, "period_end"))
    return good, marked.filter(F.col("reason").isNotNull())


def validated_approvals(obs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows, quarantined rows with ``reason``) of distinct input rows."""
    return split_approvals(marked_approvals(obs))


def marked_activity(obs: DataFrame) -> DataFrame:
    distinct = obs.distinct()
    return distinct.withColumn("reason", activity_problem(distinct))


def split_activity(marked: DataFrame) -> tuple[DataFrame, DataFrame]:
    good = (marked.filter(F.col("reason").isNull())
            .withColumn("obs_value", nan_to_null("obs_value"))
            .withColumn("quarter", quarter_label("time_period"))
            .withColumn("quarter_end", quarter_end_of_period("time_period"))
            .select(*ACTIVITY_INGEST_COLUMNS, "quarter", "quarter_end"))
    return good, marked.filter(F.col("reason").isNotNull())


def validated_activity(obs: DataFrame) -> tuple[DataFrame, DataFrame]:
    return split_activity(marked_activity(obs))


def ingest_approval_messages(spark: SparkSession, base_dir: str, out_root: str | None = None) -> DataFrame:
    """Validate landed approvals rows under the declared schema; write clean
    rows partitioned by dataflow and bad rows to a quarantine with a reason."""
    out = output(spark, "ingest_approval_messages", out_root)
    marked = marked_approvals(tables.approval_obs(spark, base_dir))
    return _write_ingest(spark, out, marked, split_approvals, ["dataflow"])


def ingest_activity_messages(spark: SparkSession, base_dir: str, out_root: str | None = None) -> DataFrame:
    """Validate landed activity rows; write clean rows partitioned by the
    quarter's year and bad rows to a quarantine with a reason."""
    out = output(spark, "ingest_activity_messages", out_root)
    marked = marked_activity(tables.activity_obs(spark, base_dir))

    def split(m: DataFrame) -> tuple[DataFrame, DataFrame]:
        good, bad = split_activity(m)
        return good.withColumn("quarter_year", F.substring("quarter", 1, 4)), bad

    return _write_ingest(spark, out, marked, split, ["quarter_year"]).drop("quarter_year")


def _write_ingest(spark: SparkSession, out, marked: DataFrame, split, partition_by: list[str]) -> DataFrame:
    """Write the quarantine and the clean table from one pass of marked rows.

    The distinct over the landed rows is kept in memory across the two writes
    so its shuffle runs once; a lost block is recomputed from the scan.
    """
    marked.persist()
    try:
        good, bad = split(marked)
        save_result(spark, bad, out, "quarantine")
        return save_result(spark, good, out, "observations", partition_by=partition_by)
    finally:
        marked.unpersist()


def ingest_quarantine_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bad landed rows by table and reason: distinct rows and messages."""
    _, bad_appr = validated_approvals(tables.approval_obs(spark, base_dir))
    _, bad_act = validated_activity(tables.activity_obs(spark, base_dir))
    parts = [bad_appr.select(F.lit("approval_obs").alias("source"), "reason", "message_id"),
             bad_act.select(F.lit("activity_obs").alias("source"), "reason", "message_id")]
    bad = parts[0].unionByName(parts[1])
    return bad.groupBy("source", "reason").agg(F.count(F.lit(1)).alias("n_rows"),
                                               F.count_distinct("message_id").alias("n_messages"))
