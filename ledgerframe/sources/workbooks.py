"""XLSX workbooks to sheet rows, decoded on the executors.

A delivery folder is listed with the ``binaryFile`` source and each workbook
is decoded inside ``mapInArrow``, so files are read in parallel by the tasks
that hold them and nothing passes through the driver.  A workbook is a zip
archive and cannot be split, so one file is decoded by one task; workbooks
are small (one month of one table) and a folder holds many of them.

The output has the shape of raw sheet rows: ``(sheet_path, sheet_name,
row_no, cells, status)`` with row 1 the header and every cell as the text
stored in the file (numbers and date serials unformatted).  A file that
cannot be decoded gives one row with a NULL ``row_no`` and its reason in
``status``; the other files are unaffected.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

from pyspark.sql import DataFrame, SparkSession

# XML namespaces of the Office Open XML spreadsheet parts.
MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
DOC_REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG_REL_NS = "http://schemas.openxmlformats.org/package/2006/relationships"

ROW_SCHEMA = "sheet_path string, sheet_name string, row_no int, cells array<string>, status string"

_REF = re.compile(r"^([A-Z]+)([0-9]+)$")


def _q(tag: str, ns: str = MAIN_NS) -> str:
    return f"{{{ns}}}{tag}"


def _column_index(ref: str) -> int:
    """0-based column of a cell reference such as ``C7``."""
    letters = _REF.match(ref).group(1)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - ord("A") + 1)
    return n - 1


def _text(node) -> str:
    guides = {t for guide in node.iter(_q("rPh")) for t in guide.iter(_q("t"))}  # readings shown above the text
    return "".join(t.text or "" for t in node.iter(_q("t")) if t not in guides)


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    root = ElementTree.fromstring(z.read("xl/sharedStrings.xml"))
    return [_text(si) for si in root.findall(_q("si"))]


def _sheets(z: zipfile.ZipFile) -> list[tuple[str, str]]:
    """(sheet name, part path) in workbook order."""
    rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.findall(_q("Relationship", PKG_REL_NS))}
    book = ElementTree.fromstring(z.read("xl/workbook.xml"))
    out = []
    for s in book.iter(_q("sheet")):
        target = targets[s.get(_q("id", DOC_REL_NS))]
        path = target.lstrip("/") if target.startswith("/") else f"xl/{target}"
        out.append((s.get("name"), path))
    return out


def _cell_value(c, shared: list[str]) -> str:
    kind = c.get("t")
    if kind == "inlineStr":
        node = c.find(_q("is"))
        return _text(node) if node is not None else ""
    v = c.find(_q("v"))
    raw = v.text if v is not None and v.text is not None else ""
    if kind == "s" and raw != "":
        return shared[int(raw)]
    return raw


def decode_workbook(content: bytes, sheet: str | None = None) -> Iterator[tuple[str, int, list[str]]]:
    """``(sheet name, row number, cells)`` of the named sheet, or the first, of one workbook.

    Rows keep their sheet row numbers; a cell missing inside a row reads ``''``.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        shared = _shared_strings(z)
        sheets = _sheets(z)
        chosen = [s for s in sheets if s[0] == sheet] if sheet is not None else sheets[:1]
        for name, part in chosen:
            root = ElementTree.fromstring(z.read(part))
            for r_index, row in enumerate(root.iter(_q("row")), start=1):
                row_no = int(row.get("r", r_index))
                cells: list[str] = []
                for pos, c in enumerate(row.findall(_q("c"))):
                    ref = c.get("r")
                    col = _column_index(ref) if ref else pos
                    while len(cells) < col:
                        cells.append("")
                    cells.append(_cell_value(c, shared))
                yield name, row_no, cells


def scan_workbooks(spark: SparkSession, root: str, sheet: str | None = None, relative_to: str | None = None) -> DataFrame:
    """Rows of the named sheet, or the first sheet, of every ``.xlsx`` file under ``root``.

    ``sheet_path`` is the file path, relative to ``relative_to`` when given
    (so ``landing/<yyyymm>/<file>.xlsx`` paths match the routing rules).
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.xlsx")
        .option("recursiveFileLookup", "true")
        .load(root)
        .select("path", "content")
    )
    prefix = relative_to.rstrip("/") + "/" if relative_to else None

    def decode(batches):
        import pyarrow as pa

        for batch in batches:
            paths = batch.column("path").to_pylist()
            contents = batch.column("content").to_pylist()
            for path, content in zip(paths, contents):
                shown = path
                if prefix:
                    at = path.find(prefix)
                    shown = path[at + len(prefix):] if at >= 0 else path
                out = []
                try:
                    for name, row_no, cells in decode_workbook(content, sheet):
                        out.append((shown, name, row_no, cells, "ok"))
                except (zipfile.BadZipFile, KeyError, ElementTree.ParseError, ValueError, AttributeError) as err:
                    out = [(shown, None, None, [], f"unreadable: {type(err).__name__}")]
                if not out:
                    out = [(shown, sheet, None, [], "sheet not found")]
                yield pa.RecordBatch.from_pylist(
                    [dict(zip(("sheet_path", "sheet_name", "row_no", "cells", "status"), r)) for r in out],
                    schema=pa.schema(
                        [("sheet_path", pa.string()), ("sheet_name", pa.string()), ("row_no", pa.int32()),
                         ("cells", pa.list_(pa.string())), ("status", pa.string())]
                    ),
                )

    return files.mapInArrow(decode, ROW_SCHEMA)
