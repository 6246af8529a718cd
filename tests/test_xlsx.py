"""Workbook decoding: hand-built .xlsx files round-trip into sheets and cells."""

from __future__ import annotations

import io
import os
import tempfile
import zipfile

from digestry.operators.discovery import sheet_frames
from digestry.sources.xlsx import decode_workbook, land_workbooks

_M = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_R = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'


def _xlsx(sheets: dict[str, str], strings: list[str]) -> bytes:
    """A minimal workbook; sheet bodies are given as raw sheetData XML."""
    buf = tempfile.SpooledTemporaryFile()
    with zipfile.ZipFile(buf, "w") as z:
        entries = "".join(f'<sheet name="{n}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i, n in enumerate(sheets))
        z.writestr("xl/workbook.xml", f"<workbook {_M} {_R}><sheets>{entries}</sheets></workbook>")
        rels = "".join(f'<Relationship Id="rId{i + 1}" Type="ws" Target="worksheets/sheet{i + 1}.xml"/>'
                       for i in range(len(sheets)))
        z.writestr("xl/_rels/workbook.xml.rels",
                   f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{rels}'
                   "</Relationships>")
        sst = "".join(f"<si><t>{s}</t></si>" for s in strings)
        z.writestr("xl/sharedStrings.xml", f"<sst {_M}>{sst}</sst>")
        z.writestr("xl/styles.xml", f'<styleSheet {_M}><cellXfs><xf numFmtId="0"/><xf numFmtId="14"/>'
                                    "</cellXfs></styleSheet>")
        for i, body in enumerate(sheets.values()):
            z.writestr(f"xl/worksheets/sheet{i + 1}.xml", body)
    buf.seek(0)
    return buf.read()


DATA = (f"<worksheet {_M}><sheetData>"
        '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="D1" t="s"><v>0</v></c></row>'
        '<row r="2"><c r="A2" t="s"><v>2</v></c><c r="B2"><v>12.5</v></c><c r="C2" s="1"><v>45123</v></c>'
        '<c r="D2" t="inlineStr"><is><t>ABC </t></is></c><c r="E2"/></row>'
        '<row r="4"><c r="B4"><v>1000000</v></c></row>'
        "</sheetData></worksheet>")


def test_decode_cells_and_errors():
    content = _xlsx({"Main data": DATA, "Broken": "<worksheet><sheetData><row"}, ["Entered by", "ERF Itm Qty", "On order"])
    rows = list(decode_workbook("books/a.xlsx", content))
    markers = [(r[1], r[2], r[3] is not None) for r in rows if r[4] is None]
    assert markers == [(0, "Main data", False), (1, "Broken", True)]
    cells = sorted((r[4], r[5], r[6], r[7]) for r in rows if r[4] is not None)
    assert cells == [
        (0, 0, "str", "Entered by"), (0, 1, "str", "ERF Itm Qty"), (0, 3, "str", "Entered by"),
        (1, 0, "str", "On order"), (1, 1, "num", "12.5"), (1, 2, "date", "2023-07-16 00:00:00"),
        (1, 3, "str", "ABC "), (1, 4, "blank", None), (3, 1, "num", "1000000"),
    ]
    # Made-up bytes standing in for a corrupted upload.
    bad = list(decode_workbook("books/bad.xlsx", b"not a zip archive"))
    assert len(bad) == 1 and bad[0][3].startswith("BadZipFile")


def test_cells_without_positions_follow_each_other():
    body = (f"<worksheet {_M}><sheetData><row><c t='s'><v>0</v></c><c><v>5</v></c></row>"
            "<row r='4'><c r='C4'><v>1</v></c><c><v>2</v></c></row><row><c><v>3</v></c></row></sheetData></worksheet>")
    cells = [r[4:] for r in decode_workbook("a.xlsx", _xlsx({"Data": body}, ["On order"])) if r[4] is not None]
    assert cells == [(0, 0, "str", "On order"), (0, 1, "num", "5"), (3, 2, "num", "1"), (3, 3, "num", "2"), (4, 0, "num", "3")]


def test_land_workbooks_then_scan(spark):
    src = tempfile.mkdtemp(prefix="books-")
    os.makedirs(os.path.join(src, "incoming"))
    with open(os.path.join(src, "incoming", "a.xlsx"), "wb") as fh:
        fh.write(_xlsx({"Main data": DATA}, ["Entered by", "ERF Itm Qty", "On order"]))
    out = tempfile.mkdtemp(prefix="landed-")
    sheets, cells = land_workbooks(spark, src, out)
    frame = sheet_frames(sheets, cells).collect()
    assert len(frame) == 1
    f = frame[0]
    assert f.workbook == "incoming/a.xlsx" and f.sheet_name == "Main data"
    assert f.n_rows == 3 and f.n_cols == 4
    assert list(f.headers) == ["Entered by", "ERF Itm Qty", "Unnamed: 2", "Entered by.1"]


def test_strict_dialect_and_phonetic_hints():
    body = (f"<worksheet {_M}><sheetData>"
            '<row><c t="s"><v>0</v></c><c t="inlineStr"><is><r><t>OSA</t></r><r><t>KA</t></r><rPh><t>reading</t></rPh></is></c></row>'
            "</sheetData></worksheet>")
    content = _xlsx({"Main": body}, ["TOKYO</t><rPh sb='0' eb='1'><t>reading</t></rPh><t>"])
    strict = tempfile.SpooledTemporaryFile()
    with zipfile.ZipFile(io.BytesIO(content)) as usual, zipfile.ZipFile(strict, "w") as out:
        for name in usual.namelist():
            out.writestr(name, usual.read(name).decode().replace(
                "http://schemas.openxmlformats.org/spreadsheetml/2006/main", "http://purl.oclc.org/ooxml/spreadsheetml/main").replace(
                "http://schemas.openxmlformats.org/officeDocument/2006/relationships", "http://purl.oclc.org/ooxml/officeDocument/relationships"))
    strict.seek(0)
    for book in (content, strict.read()):
        cells = [r[4:] for r in decode_workbook("a.xlsx", book) if r[4] is not None]
        assert cells == [(0, 0, "str", "TOKYO"), (0, 1, "str", "OSAKA")]


def test_a_workbook_without_sheets_is_an_error():
    row, = decode_workbook("a.xlsx", _xlsx({}, []))
    assert row[3] is not None and row[4] is None


def test_rows_leave_before_a_sheet_is_read_to_its_end():
    rows = "".join(f'<row><c><v>{i}</v></c></row>' for i in range(5000))
    content = _xlsx({"Cut off": f"<worksheet {_M}><sheetData>{rows}<row"}, [])
    decoded = decode_workbook("a.xlsx", content)
    assert next(decoded)[4:] == (0, 0, "num", "0")
    assert list(decoded)[-1][3] is not None
