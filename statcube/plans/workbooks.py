"""Quarterly workbook jobs: demolitions, dwellings not yet commenced and
value of work not yet commenced, plus the download and sheet reports.

Each workbook download lands as a file whose cells are decoded into
``workbook_cells``; ``download_runs`` logs every attempt. The quarterly jobs
read the latest successful download (or every one, to compare releases),
unpack the series headers, put each series on its quarter grid, parse the
numbers (quarantining text that is not a number) and add four-quarter
trailing sums. One function serves the three workbooks through a
:class:`WorkbookSpec`.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statcube.functions.labels import (BUILDING_TYPE_TOTAL, WORK_TYPE_TOTAL, clean_label, header_parts,
                                       replace_labels, split_header, strip_edges)
from statcube.functions.numbers import parse_integer
from statcube.functions.periods import (monthly_release_quarter, monthly_release_tag,
                                        quarter_of_date, quarterly_release_quarter,
                                        quarterly_release_tag, serial_to_date)
from statcube.operators.revisions import spread
from statcube.operators.sheets import (FIRST_DATA_ROW, PREAMBLE_ROWS, data_cells, data_rows, headers,
                                       non_numeric, series_grid, sheet_cells, with_values)
from statcube.operators.windows import trailing_window
from statcube.plans.common import output, save_csv, save_result
from statcube.sources import tables
from statcube.sources.sinks import read_csv_records

# Constant members of the sheet tables.
STATES_AND_TERRITORIES = "States and Territories"
TOTAL_WORK = "Total Work"
TOTAL_SECTOR = "Total Sector"
ORIGINAL = "Original"
CURRENT_PRICES = "Current Prices"


@dataclass(frozen=True)
class WorkbookSpec:
    """How one workbook's data sheet becomes a quarterly table."""

    workbook: str
    fields: tuple[str, ...]
    value_column: str
    year_end_column: str
    constants: dict[str, str]
    columns: tuple[str, ...]
    key: tuple[str, ...]
    all_release_columns: tuple[str, ...]
    measure: str | None = None
    replacements: dict[str, dict[str, str]] = field(default_factory=dict)
    monthly_release: bool = False

    @property
    def series(self) -> list[str]:
        return [f for f in self.fields if f != "measure"]

    @property
    def csv_order(self) -> list[str]:
        return ["quarter", *[k for k in self.key if k != "quarter"]]


DEMOLITIONS = WorkbookSpec(
    workbook="demolitions",
    fields=("measure", "building_type", "region"),
    value_column="dwelling_units_demolished",
    year_end_column="year_end_dwelling_units_demolished",
    constants={"region_type": STATES_AND_TERRITORIES, "building_work_type": TOTAL_WORK,
               "sector": TOTAL_SECTOR},
    replacements={"building_type": BUILDING_TYPE_TOTAL},
    columns=("region", "region_type", "building_work_type", "sector", "building_type", "quarter",
             "dwelling_units_demolished", "year_end_dwelling_units_demolished", "quarter_end"),
    key=("region", "building_type", "quarter"),
    all_release_columns=("path", "as_of", "region", "region_type", "building_work_type", "sector",
                         "building_type", "quarter", "dwelling_units_demolished",
                         "year_end_dwelling_units_demolished", "quarter_end"),
    monthly_release=True,
)

DWELLINGS_NOT_COMMENCED = WorkbookSpec(
    workbook="dwellings_not_commenced",
    fields=("measure", "building_type", "building_work_type", "state"),
    value_column="dwelling_units_not_commenced",
    year_end_column="year_end_dwelling_units_not_commenced",
    constants={"region_type": STATES_AND_TERRITORIES, "sector": TOTAL_SECTOR,
               "adjustment_type": ORIGINAL, "price_adjustment": CURRENT_PRICES},
    replacements={"building_type": BUILDING_TYPE_TOTAL, "building_work_type": WORK_TYPE_TOTAL},
    columns=("state", "region_type", "building_work_type", "sector", "building_type", "adjustment_type",
             "quarter", "price_adjustment", "dwelling_units_not_commenced",
             "year_end_dwelling_units_not_commenced", "quarter_end"),
    key=("state", "building_work_type", "building_type", "quarter"),
    all_release_columns=("path", "as_of", "state", "building_work_type", "building_type", "quarter",
                         "dwelling_units_not_commenced", "year_end_dwelling_units_not_commenced",
                         "quarter_end"),
)

VALUE_NOT_COMMENCED = WorkbookSpec(
    workbook="value_not_commenced",
    fields=("measure", "building_type", "state"),
    value_column="value_not_commenced",
    year_end_column="year_end_value_not_commenced",
    measure="Value of work not yet commenced",
    constants={"region_type": STATES_AND_TERRITORIES, "building_work_type": TOTAL_WORK,
               "sector": TOTAL_SECTOR, "price_adjustment": CURRENT_PRICES, "adjustment_type": ORIGINAL},
    replacements={"building_type": BUILDING_TYPE_TOTAL},
    columns=("state", "region_type", "building_work_type", "sector", "building_type", "price_adjustment",
             "adjustment_type", "quarter", "value_not_commenced", "year_end_value_not_commenced",
             "quarter_end"),
    key=("state", "building_type", "quarter"),
    all_release_columns=("path", "as_of", "state", "building_type", "quarter", "value_not_commenced",
                         "year_end_value_not_commenced", "quarter_end"),
)

SPECS = {s.workbook: s for s in (DEMOLITIONS, DWELLINGS_NOT_COMMENCED, VALUE_NOT_COMMENCED)}
# Workbooks released monthly; the others follow the quarterly release rule.
MONTHLY_WORKBOOKS = sorted(s.workbook for s in SPECS.values() if s.monthly_release)


# --- downloads ---------------------------------------------------------------

def ok_runs(runs: DataFrame) -> DataFrame:
    """Successful downloads: HTTP 200 and a stored file."""
    return runs.filter((F.col("http_status") == 200) & F.col("path").isNotNull())


def latest_downloads(runs: DataFrame) -> DataFrame:
    """Per workbook the successful run with the greatest ``as_of``, then ``run_id``,
    with counts of successful and other runs."""
    ok = (F.col("http_status") == 200) & F.col("path").isNotNull()
    per = runs.groupBy("workbook").agg(
        F.max(F.when(ok, F.struct("as_of", "run_id", "path"))).alias("_best"),
        F.count(F.when(ok, 1)).alias("n_ok"), F.count(F.when(~ok | ok.isNull(), 1)).alias("n_failed"))
    return (per.filter(F.col("n_ok") > 0)
            .select("workbook", F.col("_best.run_id").alias("run_id"), F.col("_best.as_of").alias("as_of"),
                    F.col("_best.path").alias("path"), "n_ok", "n_failed"))


def latest_workbook_download(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each workbook, the landed download the quarterly jobs should read."""
    return latest_downloads(tables.download_runs(spark, base_dir))


# --- the quarterly tables ----------------------------------------------------

def _header_fields(heads: DataFrame, spec: WorkbookSpec) -> DataFrame:
    """Series fields of each header; a column without header text is no series."""
    parts = split_header("header", len(spec.fields))
    named = heads.filter(F.col("header").isNotNull() & (clean_label("header") != ""))
    out = named.select("*", *[p.alias(name) for p, name in zip(parts, spec.fields)])
    for column, mapping in spec.replacements.items():
        out = out.withColumn(column, replace_labels(column, mapping))
    if spec.measure is not None:
        out = out.filter(F.col("measure") == spec.measure)
    return out


def workbook_quarterly(cells: DataFrame, downloads: DataFrame, spec: WorkbookSpec
                       ) -> tuple[DataFrame, DataFrame]:
    """(quarterly table, quarantine) of the given downloads of one workbook.

    ``downloads`` is ``(path, as_of)``; each download is read separately and
    its trailing sums use only its own rows. The result keeps ``path`` and
    ``as_of``. Two values for one series-quarter of a download fail the job.
    """
    picked = downloads.select("path", "as_of")
    sheet = sheet_cells(cells.join(picked.select("path"), "path", "left_semi"))
    heads = _header_fields(headers(sheet), spec).join(picked, "path", "inner")
    values = data_cells(sheet)
    grid = with_values(series_grid(heads, data_rows(sheet)), values)

    series = ["path", *spec.series]
    w = trailing_window(series, ["date"], 4)
    repeated = F.lag("quarter").over(Window.partitionBy(*series).orderBy("date")) == F.col("quarter")
    checked = grid.withColumn("_v", F.when(repeated, F.raise_error(
        F.lit(f"two values for one series-quarter in {spec.workbook}")).cast("double")).otherwise(F.col("value")))
    summed = checked.withColumn(
        spec.year_end_column, F.when(F.count("_v").over(w) == 4, F.sum("_v").over(w)))
    table = summed.withColumns({spec.value_column: F.col("_v"),
                                **{c: F.lit(v) for c, v in spec.constants.items()}})
    quarantine = (non_numeric(values).join(headers(sheet), ["path", "col"], "left")
                  .select("path", "row", "col", "cell", "header"))
    return table, quarantine


def _latest_of(runs: DataFrame, workbook: str) -> DataFrame:
    return latest_downloads(runs).filter(F.col("workbook") == workbook).select("path", "as_of")


def _all_of(runs: DataFrame, workbook: str) -> DataFrame:
    return ok_runs(runs).filter(F.col("workbook") == workbook).select("path", "as_of")


def latest_quarterly_table(spark: SparkSession, base_dir: str, spec: WorkbookSpec) -> DataFrame:
    """The quarterly table of the latest download of ``spec``'s workbook."""
    downloads = _latest_of(tables.download_runs(spark, base_dir), spec.workbook)
    return workbook_quarterly(tables.workbook_cells(spark, base_dir), downloads, spec)[0].select(*spec.columns)


def run_workbook_quarterly(spark: SparkSession, base_dir: str, spec: WorkbookSpec,
                           out_root: str | None = None) -> DataFrame:
    """Latest download of ``spec``'s workbook: quarantine, result table, CSV."""
    out = output(spark, f"{spec.workbook}_quarterly", out_root)
    runs = tables.download_runs(spark, base_dir)
    table, quarantine = workbook_quarterly(tables.workbook_cells(spark, base_dir),
                                           _latest_of(runs, spec.workbook), spec)
    save_result(spark, quarantine, out, "quarantine")
    result = save_result(spark, table.select(*spec.columns), out)
    save_csv(result, out, sort_by=spec.csv_order)
    return result


def demolitions_quarterly(spark: SparkSession, base_dir: str, out_root: str | None = None) -> DataFrame:
    """Quarterly dwellings approved for demolition by state and building type,
    latest landed workbook, with four-quarter trailing sums."""
    return run_workbook_quarterly(spark, base_dir, DEMOLITIONS, out_root)


def dwellings_not_commenced_quarterly(spark: SparkSession, base_dir: str,
                                      out_root: str | None = None) -> DataFrame:
    """Quarterly dwellings not yet commenced by state, building type and work
    type, latest landed workbook, with four-quarter trailing sums."""
    return run_workbook_quarterly(spark, base_dir, DWELLINGS_NOT_COMMENCED, out_root)


def value_not_commenced_quarterly(spark: SparkSession, base_dir: str,
                                  out_root: str | None = None) -> DataFrame:
    """Quarterly value of work not yet commenced by state and building type,
    latest landed workbook, other measures dropped, with trailing sums."""
    return run_workbook_quarterly(spark, base_dir, VALUE_NOT_COMMENCED, out_root)


def all_releases(spark: SparkSession, base_dir: str, spec: WorkbookSpec) -> DataFrame:
    runs = tables.download_runs(spark, base_dir)
    table, _ = workbook_quarterly(tables.workbook_cells(spark, base_dir), _all_of(runs, spec.workbook), spec)
    return table.select(*spec.all_release_columns)


def demolitions_all_releases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Demolition series with trailing sums for every landed download."""
    return all_releases(spark, base_dir, DEMOLITIONS)


def dwellings_not_commenced_all_releases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dwellings-not-commenced series with trailing sums for every landed download."""
    return all_releases(spark, base_dir, DWELLINGS_NOT_COMMENCED)


def value_not_commenced_all_releases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Value-not-commenced series with trailing sums for every landed download."""
    return all_releases(spark, base_dir, VALUE_NOT_COMMENCED)


def quarterly_workbook_csv_exports(spark: SparkSession, base_dir: str,
                                   out_root: str | None = None) -> DataFrame:
    """Write the three quarterly workbook tables as CSV folders and return
    every record as written, tagged with its workbook."""
    out = output(spark, "quarterly_workbook_csv_exports", out_root)
    runs = tables.download_runs(spark, base_dir)
    cells = tables.workbook_cells(spark, base_dir)
    lines = None
    for spec in SPECS.values():
        table, _ = workbook_quarterly(cells, _latest_of(runs, spec.workbook), spec)
        path = save_csv(table.select(*spec.columns), out, spec.workbook,
                        sort_by=spec.csv_order)
        tagged = read_csv_records(spark, path).select(F.lit(spec.workbook).alias("workbook"), "row_text")
        lines = tagged if lines is None else lines.unionByName(tagged)
    return lines


# --- sheet reports -----------------------------------------------------------

def _ok_sheet(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    runs = ok_runs(tables.download_runs(spark, base_dir)).select("run_id", "workbook", "as_of", "path")
    cells = tables.workbook_cells(spark, base_dir).join(runs.select("path"), "path", "left_semi")
    return sheet_cells(cells), runs


def _trailing_nonempty(parts: Column) -> Column:
    """Drop the empty parts at the end of an array of strings."""
    from_end = F.array_position(F.reverse(F.transform(parts, lambda p: p != "")), F.lit(True))
    return F.when(from_end == 0, F.array().cast("array<string>")).otherwise(
        F.slice(parts, 1, F.size(parts) - from_end.cast("int") + 1))


def workbook_long_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every successful download's data sheet as long rows: header fields,
    quarter and value."""
    return long_series_table(tables.workbook_cells(spark, base_dir), tables.download_runs(spark, base_dir))


def long_series_table(cells: DataFrame, runs: DataFrame) -> DataFrame:
    """Long series rows of the cells of successful downloads (see :func:`workbook_long_series`)."""
    runs = ok_runs(runs).select("run_id", "workbook", "as_of", "path")
    sheet = sheet_cells(cells.join(runs.select("path"), "path", "left_semi"))
    fields = _trailing_nonempty(F.transform(F.split("header", ";"), lambda p: strip_edges(p)))
    heads = headers(sheet).join(runs, "path", "inner").withColumn("fields", fields)
    grid = with_values(series_grid(heads, data_rows(sheet)), data_cells(sheet))
    return grid.select("path", "workbook", "as_of", "col", "fields", "quarter", "quarter_end", "value",
                       "numeric")


def workbook_header_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct series header per workbook, parsed into its fields."""
    sheet, runs = _ok_sheet(spark, base_dir)
    heads = headers(sheet).join(runs, "path", "inner").select("workbook", "header").distinct()
    parts = header_parts("header")
    work_type = F.when(F.col("workbook") == DWELLINGS_NOT_COMMENCED.workbook,
                       replace_labels(F.get(F.col("parts"), 2), WORK_TYPE_TOTAL)).otherwise(F.lit(TOTAL_WORK))
    return heads.withColumn("parts", parts).select(
        "workbook", "header", "parts", F.get(F.col("parts"), 0).alias("measure"),
        replace_labels(F.get(F.col("parts"), 1), BUILDING_TYPE_TOTAL).alias("building_type"),
        work_type.alias("work_type"),
        F.get(F.col("parts"), F.size("parts") - 1).alias("region"))


def workbook_period_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarter label and quarter end of each data row of each landed workbook."""
    rows = data_rows(sheet_cells(tables.workbook_cells(spark, base_dir)))
    return rows.select("path", "row", "serial", "date", "quarter", "quarter_end")


def workbook_series_metadata(spark: SparkSession, base_dir: str) -> DataFrame:
    """Preamble metadata of each series column, with its count of numeric cells."""
    sheet, _ = _ok_sheet(spark, base_dir)
    cols = sheet.filter(F.col("col") >= 2)
    text = strip_edges("cell")
    pre = {name: F.max(F.when(F.col("row") == r, text)).alias(name) for r, name in PREAMBLE_ROWS.items()}
    numeric = F.col("cell").isNotNull() & text.rlike(r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$")
    per = cols.groupBy("path", "col").agg(
        F.max(F.when(F.col("row") == 1, F.col("cell"))).alias("header"), *pre.values(),
        F.count(F.when((F.col("row") >= FIRST_DATA_ROW) & numeric, 1)).alias("n_values"))
    serial = lambda c: F.when(parse_integer(c).isNotNull(), serial_to_date(parse_integer(c)))
    return per.filter(F.col("header").isNotNull()).select(
        "path", "col", "header", "unit", "series_type", "data_type", "frequency",
        serial("series_start").alias("series_start"), serial("series_end").alias("series_end"),
        parse_integer("n_declared").alias("n_declared"), "series_id", "n_values")


def non_numeric_cells_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Data cells of landed workbooks whose text is not a number, with their
    location and series header."""
    sheet = sheet_cells(tables.workbook_cells(spark, base_dir))
    bad = non_numeric(data_cells(sheet))
    return bad.join(headers(sheet), ["path", "col"], "left").select("path", "row", "col", "cell", "header")


def workbook_value_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """How each workbook series value changes across successive downloads."""
    sheet, runs = _ok_sheet(spark, base_dir)
    # A column without header text is no series, and a row without a day serial has no quarter.
    heads = headers(sheet).select("path", "col", clean_label("header").alias("series")).filter("series != ''")
    rows = data_rows(sheet).filter(F.col("quarter").isNotNull()).select("path", "row", "quarter")
    values = data_cells(sheet).filter(F.col("numeric"))
    joined = (values.join(heads, ["path", "col"], "inner").join(rows, ["path", "row"], "inner")
              .join(runs, "path", "inner"))
    # Download order; the value breaks ties between columns of one download.
    order = F.struct("as_of", "run_id", "value")
    key = ["workbook", "series", "quarter"]
    return spread(joined, key).groupBy(*key).agg(
        F.count_distinct("path").alias("n_downloads"), F.count_distinct("value").alias("n_values"),
        F.min_by("value", order).alias("first_value"), F.max_by("value", order).alias("last_value"))


# --- release tags and coverage ---------------------------------------------

def _release_tag() -> Column:
    return F.when(F.col("workbook").isin(MONTHLY_WORKBOOKS), monthly_release_tag("as_of")).otherwise(
        quarterly_release_tag("as_of"))


def release_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    """The monthly or quarterly release tag each download run should fetch."""
    runs = tables.download_runs(spark, base_dir)
    return runs.select("run_id", "workbook", "as_of", monthly_release_tag("as_of").alias("monthly_tag"),
                       quarterly_release_tag("as_of").alias("quarterly_tag"),
                       _release_tag().alias("release_tag"))


def download_release_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per workbook and release tag: successful and failed runs, as-of span
    and the path of the latest successful run."""
    runs = tables.download_runs(spark, base_dir).withColumn("release_tag", _release_tag())
    ok = (F.col("http_status") == 200) & F.col("path").isNotNull()
    return runs.groupBy("workbook", "release_tag").agg(
        F.count(F.when(ok, 1)).alias("n_ok"), F.count(F.when(~F.coalesce(ok, F.lit(False)), 1)).alias("n_failed"),
        F.min("as_of").alias("first_as_of"), F.max("as_of").alias("last_as_of"),
        F.max(F.when(ok, F.struct("as_of", "run_id", "path")))["path"].alias("latest_path"))


def stale_workbook_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each download holds the release its run asked for. One without any quarter is stale."""
    runs = tables.download_runs(spark, base_dir)
    cells = tables.workbook_cells(spark, base_dir)
    dates = cells.filter((F.col("sheet") == "Data1") & (F.col("col") == 1) & (F.col("row") >= FIRST_DATA_ROW))
    latest = dates.groupBy("path").agg(F.max(parse_integer("cell")).alias("_serial"))
    joined = runs.join(latest, "path", "left")
    expected = F.when(F.col("workbook").isin(MONTHLY_WORKBOOKS), monthly_release_quarter("as_of")).otherwise(
        quarterly_release_quarter("as_of"))
    actual = quarter_of_date(F.when(F.col("_serial").isNotNull(), serial_to_date("_serial")))
    out = joined.select("run_id", "workbook", "as_of", expected.alias("expected_quarter"),
                        actual.alias("actual_quarter"), "http_status", "path")
    failed = F.coalesce(F.col("http_status") != 200, F.lit(True)) | F.col("path").isNull()
    status = (F.when(failed, "failed")
              .when(F.col("actual_quarter") >= F.col("expected_quarter"), "ok").otherwise("stale"))
    return out.select("run_id", "workbook", "as_of", "expected_quarter", "actual_quarter",
                      status.alias("status"))


def duplicate_workbook_downloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of successful downloads with identical cells.

    A download's cell set is fingerprinted by its size and two independent
    order-free hash sums (96 bits), aggregated map-side; downloads with equal
    workbook and fingerprint form a group whose canonical path is the one of
    the smallest run id.
    """
    runs = ok_runs(tables.download_runs(spark, base_dir)).select("run_id", "workbook", "path")
    cells = (tables.workbook_cells(spark, base_dir).join(runs.select("path"), "path", "left_semi")
             .select("path", "sheet", "row", "col", "cell").distinct())
    h1 = F.xxhash64("sheet", "row", "col", F.coalesce("cell", F.lit("\u0000"))).cast("decimal(38,0)")
    h2 = F.hash("sheet", "row", "col", F.coalesce("cell", F.lit("\u0000"))).cast("decimal(38,0)")
    prints = cells.groupBy("path").agg(F.count(F.lit(1)).alias("_n"), F.sum(h1).alias("_h1"),
                                       F.sum(h2).alias("_h2"))
    per_run = runs.join(prints, "path", "left").fillna(0, ["_n"])
    group = ["workbook", "_n", "_h1", "_h2"]
    groups = per_run.groupBy(*group).agg(F.min_by("path", "run_id").alias("canonical_path"),
                                         F.count(F.lit(1)).alias("n_copies"))
    joined = per_run.alias("r").join(groups.alias("g"),
                                     [F.col(f"r.{g}").eqNullSafe(F.col(f"g.{g}")) for g in group])
    return joined.select(F.col("r.path").alias("path"), F.col("r.workbook").alias("workbook"),
                         F.col("r.run_id").alias("run_id"), "canonical_path", "n_copies")
