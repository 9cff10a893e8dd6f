"""Decoder of spreadsheet workbooks (xlsx) on Spark.

Workbook files are read with the ``binaryFile`` source; each file is decoded
inside a task (``mapInPandas``, Arrow batches) into one row per non-empty
cell: ``path, sheet, row, col, cell`` with 1-based positions and the cell's
text as stored (numbers and date serials as their digits, strings resolved
through the shared-string table or inline). A workbook is a zip archive and
cannot be split, so parallelism is one task per file.
"""

from __future__ import annotations

import sys

import io
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

# Code of this module runs inside tasks; ship it with them rather than
# relying on the package being installed on every executor.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CELL_SCHEMA = "path string, sheet string, row int, col int, cell string"

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_REF = re.compile(r"^([A-Z]+)([0-9]+)$")
_BATCH_ROWS = 50_000


def column_number(letters: str) -> int:
    """Spreadsheet column letters to a 1-based number (A=1, Z=26, AA=27)."""
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{_MAIN}t"))


def workbook_cells(content: bytes) -> Iterator[tuple[str, int, int, str]]:
    """(sheet, row, col, text) of every non-empty cell of an xlsx archive."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        names = set(z.namelist())
        shared: list[str] = []
        if "xl/sharedStrings.xml" in names:
            root = ElementTree.fromstring(z.read("xl/sharedStrings.xml"))
            shared = [_text(si) for si in root.iter(f"{_MAIN}si")]
        rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        targets = {r.get("Id"): r.get("Target") for r in rels.iter(f"{_PKG_REL}Relationship")}
        book = ElementTree.fromstring(z.read("xl/workbook.xml"))
        for sheet in book.iter(f"{_MAIN}sheet"):
            target = targets.get(sheet.get(f"{_REL}id"), "")
            member = target.lstrip("/") if target.startswith("/") else f"xl/{target}"
            if member not in names:
                continue
            for _, c in ElementTree.iterparse(io.BytesIO(z.read(member))):
                if c.tag != f"{_MAIN}c":
                    continue
                m = _REF.match(c.get("r", ""))
                kind = c.get("t", "n")
                v = c.find(f"{_MAIN}v")
                if kind == "inlineStr":
                    node = c.find(f"{_MAIN}is")
                    text = _text(node) if node is not None else None
                elif v is None or v.text is None:
                    text = None
                elif kind == "s":
                    text = shared[int(v.text)]
                else:
                    text = v.text
                if m and text is not None:
                    yield sheet.get("name"), int(m.group(2)), column_number(m.group(1)), text
                c.clear()


def _decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        for path, content in zip(pdf["path"], pdf["content"]):
            rows: list[tuple] = []
            for sheet, r, c, text in workbook_cells(bytes(content)):
                rows.append((path, sheet, r, c, text))
                if len(rows) >= _BATCH_ROWS:
                    yield pd.DataFrame(rows, columns=["path", "sheet", "row", "col", "cell"])
                    rows = []
            if rows:
                yield pd.DataFrame(rows, columns=["path", "sheet", "row", "col", "cell"])


def read_workbooks(spark: SparkSession, paths, pattern: str = "*.xlsx") -> DataFrame:
    """Cell table of every workbook under ``paths`` whose name matches ``pattern``."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern) \
        .option("recursiveFileLookup", "true").load(paths)
    return files.select("path", "content").mapInPandas(_decode, CELL_SCHEMA)
