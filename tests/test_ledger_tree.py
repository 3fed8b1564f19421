"""Reading a folder of spreadsheet files the test writes itself.

Every order number, product and amount below is made up for the test.
"""

import io
import os
import tempfile
import zipfile

import pytest
from pyspark.sql import functions as F

from tallyspark.sources import ledger_tree as T
from tallyspark.sources.workbooks import convert_to_csv, export_sheet

SHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG_NS = "http://schemas.openxmlformats.org/package/2006/relationships"


def _workbook() -> bytes:
    """A workbook whose first sheet mixes shared strings, inline strings, a number and a gap."""
    shared = f'<sst xmlns="{SHEET_NS}"><si><t>订单号</t></si><si><t>备注</t></si><si><t>007</t></si></sst>'
    sheet = (
        f'<worksheet xmlns="{SHEET_NS}"><sheetData>'
        '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c></row>'
        '<row r="2"><c r="A2" t="s"><v>2</v></c><c r="B2" t="inlineStr"><is><t>gift</t></is></c></row>'
        '<row r="3"><c r="B3"><v>12.5</v></c></row>'
        "</sheetData></worksheet>"
    )
    workbook = (
        f'<workbook xmlns="{SHEET_NS}" xmlns:r="{REL_NS}"><sheets>'
        '<sheet name="first" sheetId="1" r:id="rId7"/></sheets></workbook>'
    )
    rels = f'<Relationships xmlns="{PKG_NS}"><Relationship Id="rId7" Target="worksheets/sheet1.xml"/></Relationships>'
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", workbook)
        z.writestr("xl/_rels/workbook.xml.rels", rels)
        z.writestr("xl/sharedStrings.xml", shared)
        z.writestr("xl/worksheets/sheet1.xml", sheet)
    return buf.getvalue()


@pytest.fixture(scope="module")
def tree(spark):
    root = tempfile.mkdtemp(prefix="tally-tree-")
    files = {
        "ship/acme +co/a.csv": "﻿订单号,地址\r\n1001.0,\"东湖区, 3号\"\r\n1002,\"two\nlines\"\r\n,\r\n1003\r\n".encode("gb18030"),
        "ship/acme +co/b.xlsx": _workbook(),
        "ship/acme +co/old.xls": b"\xd0\xcf\x11\xe0 not a zip",
        "ship/acme +co/~$a.csv": "订单号\r\n9999\r\n".encode("gb18030"),
        "ship/acme +co/notes.txt": b"ignored",
    }
    for rel, data in files.items():
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as f:
            f.write(data)
    return T.stage_tree(spark, root, f"{tempfile.mkdtemp(prefix='tally-staged-')}/decoded")


def test_csv_lines_keep_their_own_header_and_quoting(tree):
    files, lines = tree
    header = {r.path: list(r.header) for r in files.collect()}
    assert header["ship/acme +co/a.csv"] == ["订单号", "地址"]
    rows = {r.line_no: list(r.cells) for r in lines.where(F.col("path") == "ship/acme +co/a.csv").collect()}
    assert rows == {1: ["1001.0", "东湖区, 3号"], 2: ["1002", "two\nlines"], 3: [None, None], 4: ["1003"]}


def test_workbook_first_sheet_as_text(tree):
    files, lines = tree
    header = {r.path: list(r.header) for r in files.collect()}
    assert header["ship/acme +co/b.xlsx"] == ["订单号", "备注"]
    rows = {r.line_no: list(r.cells) for r in lines.where(F.col("path") == "ship/acme +co/b.xlsx").collect()}
    assert rows == {1: ["007", "gift"], 2: [None, "12.5"]}


def test_binary_workbooks_are_reported_and_other_files_skipped(tree):
    files, _ = tree
    errors = {r.path: r.error for r in files.collect()}
    assert errors["ship/acme +co/old.xls"] is not None
    assert errors["ship/acme +co/a.csv"] is None
    assert "ship/acme +co/notes.txt" not in errors


def test_fields_map_and_header_audit(tree):
    files, lines = tree
    fields = {r.source_row: r.fields for r in T.fields_by_header(files, lines).where(F.col("source_file").endswith("a.csv")).collect()}
    assert fields[4] == {"订单号": "1003", "地址": None}
    audited = {r.source_file for r in T.header_audit(files).collect()}
    assert "ship/acme +co/~$a.csv" not in audited and "ship/acme +co/b.xlsx" in audited


def _write(root: str, files: dict[str, bytes]) -> str:
    for name, data in files.items():
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as f:
            f.write(data)
    return root


def _read(*path: str) -> bytes:
    with open(os.path.join(*path), "rb") as f:
        return f.read()


def test_conversion_copies_csv_bytes_and_converts_workbooks(spark, tmp_path):
    text = "订单号,地址\n\t007 ,\"two\nlines\"  \n008,x".encode("gb18030")
    root = _write(f"{tmp_path}/in", {"a/货 1.csv": text, "a/b.xlsx": _workbook(), "a/b.xlsx.csv": b"k\r\n", "a/~$b.xlsx": b"lock", "a/none.csv": b""})
    rows = convert_to_csv(spark, root, f"{tmp_path}/out").collect()
    assert {(r.source_file, r.converted, r.rows) for r in rows} == {("a/货 1.csv", False, 2), ("a/b.xlsx", True, 2), ("a/b.xlsx.csv", False, 0), ("a/~$b.xlsx", False, 0)}
    assert _read(tmp_path, "out/copied/a/货 1.csv") == text and _read(tmp_path, "out/copied/a/~$b.xlsx") == b"lock"
    assert _read(tmp_path, "out/converted/a/b.xlsx.csv").decode("gb18030") == "订单号,备注\r\n007,gift\r\n,12.5\r\n"
    assert sorted(os.listdir(tmp_path / "out/copied/a")) == ["b.xlsx.csv", "~$b.xlsx", "货 1.csv"]


def _two_sheets(rows: list[list[str]]) -> bytes:
    """A workbook with a cover and a sheet of the given rows; empty rows are left out of the file."""
    cells = lambda row: "".join(f'<c t="inlineStr"><is><t xml:space="preserve">{c}</t></is></c>' for c in row)
    sheet = lambda rows: f'<worksheet xmlns="{SHEET_NS}"><sheetData>' + "".join(f'<row r="{i}">{cells(r)}</row>' for i, r in enumerate(rows, 1) if r) + "</sheetData></worksheet>"
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{SHEET_NS}" xmlns:r="{REL_NS}"><sheets><sheet name="cover" r:id="a"/><sheet name="detail" r:id="b"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{PKG_NS}"><Relationship Id="b" Target="/xl/two.xml"/><Relationship Id="a" Target="one.xml"/></Relationships>')
        z.writestr("xl/one.xml", sheet([["about"]]))
        z.writestr("xl/two.xml", sheet(rows))
    return buf.getvalue()


@pytest.mark.parametrize("sheet", ["detail", 1])
def test_sheet_export_keeps_every_cell_in_order(spark, tmp_path, sheet):
    lines = [["0012", " padded "], [], ["a,b", 'say "x"'], ["3", "two\nlines"], ["5", ""]]
    root = _write(f"{tmp_path}/in", {"s/full.xlsx": _two_sheets([["no", "note"], *lines]), "s/bare.xlsx": _two_sheets([["no", "note"]]), "s/empty.xlsx": _two_sheets([])})
    found = export_sheet(spark, root, f"{tmp_path}/out", sheet, lines=2).orderBy("first_row").collect()
    assert [tuple(r) for r in found] == [("s/full.xlsx", 0, 2), ("s/full.xlsx", 2, 2), ("s/full.xlsx", 4, 1)]
    back = [T.csv_rows(_read(tmp_path, f"out/s/full.xlsx/{r.first_row}.csv"), "gb18030") for r in found]
    assert all(rows[0] == ["no", "note"] for rows in back)
    assert [row for rows in back for row in rows[1:]] == [row or ["", ""] for row in lines]


def test_a_workbook_without_the_sheet_is_named(spark, tmp_path):
    root = _write(f"{tmp_path}/in", {"s/odd.xlsx": _workbook()})
    with pytest.raises(Exception, match="odd.xlsx can't be exported: no sheet 'detail'"):
        export_sheet(spark, root, f"{tmp_path}/out", "detail")


def test_long_cells_keep_their_file():
    from tallyspark.sources.ledger_tree import csv_rows

    long = "x" * 140_000
    assert csv_rows(f"order,note\n1,{long}\n".encode(), "gb18030") == [["order", "note"], ["1", long]]
