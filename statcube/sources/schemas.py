"""Declared schemas of the landed tables.

Landed tables are always read under these schemas, never inferred, so that a
code such as ``"1"`` or ``"TOT"`` stays a string and a new period adds rows,
not columns.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, D, L, I, TS, DT = (T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType(),
                      T.TimestampType(), T.DateType())


def _struct(*fields: tuple) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


APPROVAL_OBS = _struct(
    ("message_id", L), ("dataflow", S), ("measure", S), ("sector", S), ("work_type", S),
    ("building_type", S), ("region_type", S), ("region", S), ("freq", S), ("time_period", S),
    ("obs_value", D), ("obs_status", S), ("obs_comment", S), ("prepared_at", TS), ("landed_at", TS),
)

ACTIVITY_OBS = _struct(
    ("message_id", L), ("dataflow", S), ("measure", S), ("region", S), ("price_adj", S),
    ("bld_work_type", S), ("sector_own", S), ("type_bldg", S), ("tsest", S), ("freq", S),
    ("time_period", S), ("obs_value", D), ("prepared_at", TS), ("landed_at", TS),
)

WORKBOOK_CELLS = _struct(("path", S), ("sheet", S), ("row", I), ("col", I), ("cell", S))

LANDED_MESSAGES = _struct(
    ("message_id", L), ("url", S), ("path", S), ("http_status", I), ("content_type", S),
    ("n_bytes", L), ("prepared_at", TS), ("landed_at", TS),
)

CODE_LISTS = _struct(("dimension", S), ("code", S), ("label", S), ("ordinal", L))

DOWNLOAD_RUNS = _struct(
    ("run_id", L), ("workbook", S), ("as_of", DT), ("http_status", I), ("path", S), ("n_bytes", L),
)

TABLES = {
    "approval_obs": APPROVAL_OBS,
    "activity_obs": ACTIVITY_OBS,
    "workbook_cells": WORKBOOK_CELLS,
    "landed_messages": LANDED_MESSAGES,
    "code_lists": CODE_LISTS,
    "download_runs": DOWNLOAD_RUNS,
}

# Dimension columns of each observation table, in series-key order. The
# code list of a column is found under its upper-cased name.
APPROVAL_DIMENSIONS = ["measure", "sector", "work_type", "building_type", "region_type", "region"]
ACTIVITY_DIMENSIONS = ["measure", "region", "price_adj", "bld_work_type", "sector_own", "type_bldg", "tsest"]

# An observation is identified by its dataflow, dimension codes and period.
APPROVAL_KEY = ["dataflow", *APPROVAL_DIMENSIONS, "time_period"]
ACTIVITY_KEY = ["dataflow", *ACTIVITY_DIMENSIONS, "time_period"]
