"""Scan a folder of .xlsx workbooks into worksheet rows of cell text.

Files are read with Spark's ``binaryFile`` source and parsed in the Python
workers with ``mapInPandas`` (a workbook is a zip archive, so one file is one
task).  The parser streams each worksheet's XML and emits only rows that hold
a cell; Spark then pads every row to its sheet's widest row and fills the
empty rows in between, so no sheet is ever gathered in one place twice.

Supported cell kinds: shared strings, inline strings, formula strings,
booleans, errors and numbers; numbers styled with a date format become ISO
dates (1900 and 1904 date systems).
"""

from __future__ import annotations

import datetime as dt
import io
import posixpath
import re
import sys
import zipfile
from collections.abc import Iterator
from itertools import batched
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The parser runs in Python workers, which need only the standard library
# and pandas: ship this module's code with the task instead of requiring the
# package to be installed on every executor.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
PKG_REL_NS = "{http://schemas.openxmlformats.org/package/2006/relationships}"

ROW_SCHEMA = "workbook STRING, sheet STRING, row_idx BIGINT, cells ARRAY<STRING>"

# Built-in number formats that display dates or times.
BUILTIN_DATE_FORMATS = frozenset(range(14, 23)) | frozenset(range(45, 48))

#: Worksheet rows that a task hands over at once.
FRAME_ROWS = 10_000

_CELL_REF = re.compile(r"([A-Z]+)([0-9]+)")


def column_index(ref: str) -> int:
    """0-based column of a cell reference such as ``AB12``."""
    letters = _CELL_REF.match(ref).group(1)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(el) -> str:
    # Plain text and rich-text runs, without phonetic hints (<rPh>).
    return "".join(t.text or "" for path in (f"{NS}t", f"{NS}r/{NS}t") for t in el.findall(path))


def _elements(stream, tag: str) -> Iterator[ET.Element]:
    """Each element of a tag once it is complete.  Its parent then lets go of it,
    so a long sheet takes no more memory than its longest row."""
    parents = []
    for event, el in ET.iterparse(stream, ("start", "end")):
        if event == "start":
            parents.append(el)
            continue
        parents.pop()
        if el.tag == tag:
            yield el
            parents[-1].clear()


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    return [_text(el) for el in _elements(z.open("xl/sharedStrings.xml"), f"{NS}si")]


def _date_styles(z: zipfile.ZipFile) -> set[int]:
    """Indexes of cell styles whose number format shows a date."""
    if "xl/styles.xml" not in z.namelist():
        return set()
    root = ET.parse(z.open("xl/styles.xml")).getroot()
    custom = set()
    for fmt in root.iter(f"{NS}numFmt"):
        code = re.sub(r'"[^"]*"|\[[^\]]*\]', "", fmt.get("formatCode", "")).lower()
        if any(ch in code for ch in "dy") or ("m" in code and ("d" in code or "y" in code)):
            custom.add(int(fmt.get("numFmtId")))
    xfs = root.find(f"{NS}cellXfs")
    styles = set()
    if xfs is not None:
        for i, xf in enumerate(xfs.findall(f"{NS}xf")):
            fid = int(xf.get("numFmtId", "0"))
            if fid in BUILTIN_DATE_FORMATS or fid in custom:
                styles.add(i)
    return styles


def _serial_to_text(value: str, date1904: bool) -> str:
    days = float(value)
    if date1904:
        epoch = dt.datetime(1904, 1, 1)
    elif days < 60:
        # The 1900 system counts a 29 February 1900 that never existed, so
        # serials before it are one day off the usual epoch.
        epoch = dt.datetime(1899, 12, 31)
    else:
        epoch = dt.datetime(1899, 12, 30)
    stamp = epoch + dt.timedelta(days=days)
    if stamp.time() == dt.time(0):
        return stamp.date().isoformat()
    return stamp.isoformat(sep=" ", timespec="seconds")


def _sheets(z: zipfile.ZipFile) -> tuple[list[tuple[str, str]], bool]:
    book = ET.parse(z.open("xl/workbook.xml")).getroot()
    pr = book.find(f"{NS}workbookPr")
    date1904 = pr is not None and pr.get("date1904") in ("1", "true")
    rels = ET.parse(z.open("xl/_rels/workbook.xml.rels")).getroot()
    target = {r.get("Id"): r.get("Target") for r in rels.iter(f"{PKG_REL_NS}Relationship")}
    out = []
    for s in book.iter(f"{NS}sheet"):
        path = target[s.get(f"{REL_NS}id")]
        path = path.lstrip("/") if path.startswith("/") else posixpath.normpath(posixpath.join("xl", path))
        out.append((s.get("name"), path))
    return out, date1904


def parse_workbook(name: str, content: bytes) -> Iterator[tuple[str, str, int, list]]:
    """Yield (workbook, sheet, row_idx, cells) for every row holding a cell;
    cells are unpadded (trailing empty cells dropped)."""
    z = zipfile.ZipFile(io.BytesIO(content))
    strings = _shared_strings(z)
    dates = _date_styles(z)
    sheets, date1904 = _sheets(z)
    for sheet, path in sheets:
        next_row = 0
        for el in _elements(z.open(path), f"{NS}row"):
            idx = int(el.get("r")) - 1 if el.get("r") else next_row
            next_row = idx + 1
            cells: dict[int, str] = {}
            next_col = 0
            for c in el.findall(f"{NS}c"):
                col = column_index(c.get("r")) if c.get("r") else next_col
                next_col = col + 1
                kind = c.get("t", "n")
                v = c.find(f"{NS}v")
                if kind == "inlineStr":
                    is_ = c.find(f"{NS}is")
                    value = _text(is_) if is_ is not None else None
                elif v is None or v.text is None:
                    value = None
                elif kind == "s":
                    value = strings[int(v.text)]
                elif kind == "b":
                    value = "TRUE" if v.text == "1" else "FALSE"
                elif kind == "n" and int(c.get("s", "0")) in dates:
                    value = _serial_to_text(v.text, date1904)
                else:
                    value = v.text
                if value is not None:
                    cells[col] = value
            if cells:
                width = max(cells) + 1
                yield name, sheet, idx, [cells.get(i) for i in range(width)]


def _parse_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        for path, content in zip(pdf["path"], pdf["content"]):
            for rows in batched(parse_workbook(posixpath.basename(path), bytes(content)), FRAME_ROWS):
                yield pd.DataFrame(list(rows), columns=["workbook", "sheet", "row_idx", "cells"])


def scan_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """One row per worksheet row of every .xlsx file in ``folder``, from row 0
    to the sheet's last non-empty row, cells padded to the sheet's widest row."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(folder).select("path", "content")
    rows = files.mapInPandas(_parse_batches, ROW_SCHEMA)
    per_sheet = rows.groupBy("workbook", "sheet").agg(F.max("row_idx").alias("_last"), F.max(F.size("cells")).alias("_width"))
    grid = per_sheet.select("workbook", "sheet", "_width", F.explode(F.sequence(F.lit(0).cast("bigint"), "_last")).alias("row_idx"))
    full = grid.join(rows, ["workbook", "sheet", "row_idx"], "left")
    cells = F.coalesce(F.col("cells"), F.array().cast("array<string>"))
    padded = F.concat(cells, F.array_repeat(F.lit(None).cast("string"), F.col("_width") - F.size(cells)))
    return full.select("workbook", "sheet", "row_idx", padded.alias("cells"))
