"""The workbook decoder on small hand-written workbooks."""

import datetime as dt
import io
import os
import tempfile
import zipfile
from decimal import Decimal

import pytest

from crosscheck.sources import xlsx
from crosscheck.sources.xlsx import decode_workbook, read_xlsx

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG = "http://schemas.openxmlformats.org/package/2006/relationships"


def workbook(rows_xml: str, shared: list[str], date1904: bool = False) -> bytes:
    """A minimal workbook: one sheet, shared strings, a date style (1) and a timestamp style (2)."""
    pr = '<workbookPr date1904="1"/>' if date1904 else ""
    files = {
        "xl/workbook.xml": f'<workbook xmlns="{MAIN}" xmlns:r="{REL}">{pr}<sheets><sheet name="S" sheetId="1" r:id="rId7"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": f'<Relationships xmlns="{PKG}"><Relationship Id="rId7" Type="{REL}/worksheet" Target="worksheets/data.xml"/></Relationships>',
        "xl/worksheets/data.xml": f'<worksheet xmlns="{MAIN}"><sheetData>{rows_xml}</sheetData></worksheet>',
        "xl/sharedStrings.xml": f'<sst xmlns="{MAIN}">'
        + "".join(f"<si>{s}</si>" for s in shared)
        + "</sst>",
        "xl/styles.xml": f'<styleSheet xmlns="{MAIN}"><numFmts><numFmt numFmtId="170" formatCode="dd/mm/yyyy hh:mm"/></numFmts>'
        '<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="170"/></cellXfs></styleSheet>',
    }
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, text in files.items():
            zf.writestr(name, text)
    return buf.getvalue()


HEADER = '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="s"><v>2</v></c><c r="D1" t="s"><v>3</v></c></row>'
SHARED = ["<t>id</t>", "<t>when</t>", "<t>amount</t>", "<t>flag</t>", "<r><t>rich </t></r><r><t>text</t></r>"]


def test_decode_cells():
    rows = HEADER + (
        '<row r="2"><c r="A2" t="s"><v>4</v></c><c r="B2" s="1"><v>45658</v></c><c r="C2"><v>12.5</v></c><c r="D2" t="b"><v>1</v></c></row>'
        '<row r="4"><c r="A4" t="inlineStr"><is><t>inline</t></is></c><c r="C4"><v>-3</v></c></row>'
        '<row r="5"><c r="B5" s="2"><v>45658.5</v></c><c r="D5" t="e"><v>#N/A</v></c></row>'
    )
    got = list(decode_workbook(workbook(rows, SHARED)))
    assert got[0] == (2, {"id": (0, "string", "rich text"), "when": (1, "date", "2025-01-01"), "amount": (2, "number", "12.5"), "flag": (3, "bool", "true")})
    assert got[1] == (4, {"id": (0, "string", "inline"), "amount": (2, "number", "-3")})
    assert got[2][1]["when"] == (1, "datetime", "2025-01-01 12:00:00")
    assert got[2][1]["flag"][1] == "error"


def test_1904_dates():
    rows = HEADER + '<row r="2"><c r="B2" s="1"><v>0</v></c></row>'
    (row,) = list(decode_workbook(workbook(rows, SHARED, date1904=True)))
    assert row[1]["when"] == (1, "date", "1904-01-01")


PLAIN = HEADER + (
    '<row r="2" spans="1:4"><c r="A2" s="0" t="s"><v>4</v></c><c r="B2" s="2"/><c r="C2"><f>SUM(C1)</f><v>1.5E-3</v></c></row>'
    '<row r="3"/>'
    '<row r="7"><c r="A7" t="inlineStr"><is><t xml:space="preserve"> a &amp;lt; b</t></is></c><c r="B7" s="1"><v>45658.25</v></c>'
    '<c r="D7" t="str"><v>é</v></c><c r="F7"><v>9</v></c></row>'
)
PLAIN_CELLS = [
    (2, {"id": (0, "string", "rich text"), "amount": (2, "number", "1.5E-3")}),
    (7, {"id": (0, "string", " a &lt; b"), "when": (1, "datetime", "2025-01-01 06:00:00"), "flag": (3, "string", "é")}),
]


def test_plain_rows_are_decoded_without_an_element_per_cell(monkeypatch):
    def refuse(*_):
        raise AssertionError("the sheet was parsed element by element")

    monkeypatch.setattr(xlsx.ET, "iterparse", refuse)
    assert list(decode_workbook(workbook(PLAIN, SHARED))) == PLAIN_CELLS


@pytest.mark.parametrize(
    "last",
    [
        '<row r="8"><!-- </row> --><c r="A8"><v>5</v></c></row>',
        '<row r="8"><c r="A8" t="str"><v>&#53;</v></c></row>',
        '<row r="8"><c r="A8" t="inlineStr"><is><r><t><![CDATA[5]]></t></r></is></c></row>',
        '<row r="8">\n<c><v>5</v></c>\n</row>',
        '<row spans="1:4" r="8"><c t="n" r="A8"><v>5</v></c></row>',
    ],
)
def test_rows_of_any_form_follow_plain_rows(last):
    got = list(decode_workbook(workbook(PLAIN + last + '<row r="9"><c r="A9"><v>6</v></c></row>', SHARED)))
    assert got[:2] == PLAIN_CELLS
    assert [(n, {k: (c, text) for k, (c, _, text) in row.items()}) for n, row in got[2:]] == [(8, {"id": (0, "5")}), (9, {"id": (0, "6")})]


def test_sheets_longer_than_a_piece(monkeypatch):
    rows = "".join(f'<row r="{n}"><c r="A{n}"><v>{n}</v></c><c r="C{n}" t="inlineStr"><is><t>é{n}</t></is></c></row>' for n in range(2, 200))
    want = [(n, {"id": (0, "number", str(n)), "amount": (2, "string", f"é{n}")}) for n in range(2, 200)]
    monkeypatch.setattr(xlsx, "_BYTES_FIRST", 401)
    monkeypatch.setattr(xlsx, "_BYTES_PER_PIECE", 97)
    assert list(decode_workbook(workbook(HEADER + rows, SHARED))) == want


def test_last_text_counts_under_a_repeated_header():
    header = HEADER.replace('<c r="D1" t="s"><v>3</v></c>', '<c r="D1" t="s"><v>0</v></c>')
    rows = '<row r="2"><c r="A2"><v>1</v></c><c r="D2"><v>2</v></c></row><row r="3"><c r="A3"><v>3</v></c></row>'
    got = list(decode_workbook(workbook(header + rows, SHARED)))
    assert got == [(2, {"id": (3, "number", "2")}), (3, {"id": (0, "number", "3")})]


def test_read_folder_types_each_column(spark):
    folder = tempfile.mkdtemp(prefix="workbooks-")
    one = HEADER + '<row r="2"><c r="A2" t="s"><v>4</v></c><c r="B2" s="1"><v>45658</v></c><c r="C2"><v>12.5</v></c><c r="D2" t="b"><v>0</v></c></row>'
    two = HEADER + '<row r="2"><c r="A2"><v>7</v></c><c r="B2" s="1"><v>45659</v></c><c r="C2"><v>1.25</v></c></row>'
    for name, rows in (("a.xlsx", one), ("b.xlsx", two)):
        with open(os.path.join(folder, name), "wb") as fh:
            fh.write(workbook(rows, SHARED))
    df = read_xlsx(spark, folder)
    types = dict(df.dtypes)
    assert types == {"id": "string", "when": "date", "amount": "decimal(18,2)", "flag": "boolean"}
    got = sorted(map(tuple, df.collect()), key=str)
    assert got == sorted(
        [("rich text", dt.date(2025, 1, 1), Decimal("12.50"), False), ("7", dt.date(2025, 1, 2), Decimal("1.25"), None)], key=str
    )
