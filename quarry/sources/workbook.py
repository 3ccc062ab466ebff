"""Excel workbooks (.xlsx) -> one cell table (path, sheet, row_idx, col_idx, value).

Spark has no spreadsheet source, so files are read with the ``binaryFile``
source and parsed in ``mapInPandas``: each workbook is one unit of work, so
the scan parallelises across files. Parsing uses only the standard library
(``zipfile`` and an incremental XML parser) and reads cached cell values:
shared strings, inline strings, numbers, booleans and formula results. Only
cells that carry a value (empty text included) become rows; positions are
0-based (row 0 is the first row).
Merged cells carry their value in the first cell only, as stored.
"""

from __future__ import annotations

import io
import posixpath
import re
import sys
import zipfile
from collections.abc import Iterator, Mapping
from itertools import islice
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The parser runs on executors: ship this module's code with each task instead of
# requiring the package to be installed on every worker.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CELL_SCHEMA = "path STRING, sheet STRING, row_idx INT, col_idx INT, value STRING"
CELLS_PER_BATCH = 50_000

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_DOC_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_REF = re.compile(r"^([A-Z]+)([0-9]+)$")


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text_of(elem: ET.Element) -> str:
    """Concatenated text of all <t> descendants (plain and rich-text runs)."""
    return "".join(t.text or "" for t in elem.iter(f"{_MAIN}t"))


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    out: list[str] = []
    with z.open("xl/sharedStrings.xml") as f:
        for _, elem in ET.iterparse(f, events=("end",)):
            if elem.tag == f"{_MAIN}si":
                out.append(_text_of(elem))
                elem.clear()
    return out


def _sheet_targets(z: zipfile.ZipFile) -> list[tuple[str, str]]:
    """(sheet name, zip member) in workbook order."""
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    target = {
        r.get("Id"): posixpath.normpath(posixpath.join("xl", r.get("Target").lstrip("/").removeprefix("xl/")))
        for r in rels.iter(f"{_PKG_REL}Relationship")
    }
    book = ET.fromstring(z.read("xl/workbook.xml"))
    return [(s.get("name"), target[s.get(f"{_DOC_REL}id")]) for s in book.iter(f"{_MAIN}sheet")]


def _cell_value(cell: ET.Element, shared: list[str]) -> str | None:
    kind = cell.get("t", "n")
    if kind == "inlineStr":
        box = cell.find(f"{_MAIN}is")
        return _text_of(box) if box is not None else None
    v = cell.find(f"{_MAIN}v")
    if v is None or v.text is None:
        return None
    if kind == "s":
        return shared[int(v.text)]
    if kind == "b":
        return "TRUE" if v.text.strip() == "1" else "FALSE"
    return v.text


def parse_workbook(path: str, content: bytes, sheets: Mapping[str, str] | None) -> Iterator[tuple]:
    """Yield (path, sheet, row_idx, col_idx, value) for every cell that carries a value."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        shared = _shared_strings(z)
        for name, member in _sheet_targets(z):
            if sheets is not None and name not in sheets:
                continue
            label = sheets[name] if sheets is not None else name
            with z.open(member) as f:
                row_no = 0
                for _, elem in ET.iterparse(f, events=("end",)):
                    if elem.tag == f"{_MAIN}row":
                        row_no = int(elem.get("r", row_no + 1))
                        col_no = -1
                        for cell in elem.iter(f"{_MAIN}c"):
                            ref = _REF.match(cell.get("r", ""))
                            col_no = _column_index(ref.group(1)) if ref else col_no + 1
                            value = _cell_value(cell, shared)
                            if value is not None:
                                yield path, label, row_no - 1, col_no, value
                        elem.clear()


def workbook_cells(
    spark: SparkSession,
    folder: str,
    sheets: Mapping[str, str] | None = None,
    glob: str = "*.xlsx",
) -> DataFrame:
    """Scan every workbook under ``folder`` (recursively) into one cell table.

    ``sheets`` maps workbook sheet names to the names written in ``sheet``;
    other sheets are skipped. Without it every sheet is read under its own
    name. ``path`` is the file path relative to ``folder``.
    """
    root = re.sub(r"^[a-zA-Z]+:", "", folder.rstrip("/"))
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .load(folder)
        .select(F.regexp_extract("path", re.escape(root) + "/(.*)$", 1).alias("path"), "content")
    )
    wanted = dict(sheets) if sheets is not None else None

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                cells = parse_workbook(path, bytes(content), wanted)
                while rows := list(islice(cells, CELLS_PER_BATCH)):
                    yield pd.DataFrame(rows, columns=["path", "sheet", "row_idx", "col_idx", "value"]).astype(
                        {"row_idx": "int32", "col_idx": "int32"}
                    )

    return files.mapInPandas(parse, CELL_SCHEMA)
