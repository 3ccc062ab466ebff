"""Workbook scan on a hand-built .xlsx with shared strings, rich text, numbers and gaps."""

from __future__ import annotations

import os
import tempfile
import zipfile

from quarry.sources.workbook import parse_workbook, workbook_cells

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def _book() -> bytes:
    """A tiny made-up workbook: sheet 'Data' with mixed cells and sheet 'Notes'."""
    path = tempfile.mktemp(suffix=".xlsx", dir=tempfile.mkdtemp(prefix="wb-", dir="/tmp"))
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("[Content_Types].xml", "<Types/>")
        z.writestr("xl/workbook.xml",
                   f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets>'
                   '<sheet name="Data" sheetId="1" r:id="rId1"/>'
                   '<sheet name="Notes" sheetId="2" r:id="rId2"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   f'<Relationship Id="rId1" Type="{REL}/worksheet" Target="worksheets/sheet1.xml"/>'
                   f'<Relationship Id="rId2" Type="{REL}/worksheet" Target="/xl/worksheets/sheet2.xml"/>'
                   '</Relationships>')
        z.writestr("xl/sharedStrings.xml",
                   f'<sst xmlns="{MAIN}"><si><t>Уезд</t></si>'
                   '<si><r><t>rich </t></r><r><t>text</t></r></si><si><t>о.п.</t></si></sst>')
        z.writestr("xl/worksheets/sheet1.xml",
                   f'<worksheet xmlns="{MAIN}"><sheetData>'
                   '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="C1" t="s"><v>2</v></c></row>'
                   '<row r="3"><c r="B3"><v>1.51</v></c><c r="AA3" t="b"><v>1</v></c>'
                   '<c r="D3" s="1"/><c r="E3" t="inlineStr"><is><t xml:space="preserve"> 12 345 </t></is></c>'
                   '<c r="F3" t="str"><f>A1</f><v>Уезд</v></c></row>'
                   '<row r="4"><c r="A4" t="s"><v>1</v></c></row>'
                   '</sheetData></worksheet>')
        z.writestr("xl/worksheets/sheet2.xml",
                   f'<worksheet xmlns="{MAIN}"><sheetData><row r="2"><c r="B2" t="inlineStr"><is><t>note</t></is>'
                   '</c></row></sheetData></worksheet>')
    with open(path, "rb") as f:
        return f.read()


def test_parse_workbook_cells():
    cells = sorted(parse_workbook("book.xlsx", _book(), None))
    assert cells == sorted([
        ("book.xlsx", "Data", 0, 0, "Уезд"),
        ("book.xlsx", "Data", 0, 2, "о.п."),
        ("book.xlsx", "Data", 2, 1, "1.51"),
        ("book.xlsx", "Data", 2, 26, "TRUE"),
        ("book.xlsx", "Data", 2, 4, " 12 345 "),
        ("book.xlsx", "Data", 2, 5, "Уезд"),
        ("book.xlsx", "Data", 3, 0, "rich text"),
        ("book.xlsx", "Notes", 1, 1, "note"),
    ])


def test_sheet_selection_and_spark_scan(spark):
    folder = tempfile.mkdtemp(prefix="books-", dir="/tmp")
    os.makedirs(f"{folder}/a/b")
    for rel in ("a/one.xlsx", "a/b/two.xlsx"):
        with open(f"{folder}/{rel}", "wb") as f:
            f.write(_book())
    df = workbook_cells(spark, folder, sheets={"Notes": "notes"})
    rows = sorted(tuple(r) for r in df.collect())
    assert rows == [("a/b/two.xlsx", "notes", 1, 1, "note"), ("a/one.xlsx", "notes", 1, 1, "note")]
    assert workbook_cells(spark, folder).count() == 16
