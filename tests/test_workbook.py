"""The workbook reader on small workbooks built here (all cell values made up for the test)."""

from __future__ import annotations

import io
import tracemalloc
import zipfile

import pytest

from supplygrid.sources.workbook import header_names, parse_sheet, read_sheets

MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
REL = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'


def workbook(sheet_xml: str, shared: list[str], sheet_name: str = "Sheet1") -> bytes:
    sst = "".join(f"<si><t>{s}</t></si>" for s in shared)
    parts = {
        "xl/workbook.xml": f'<workbook {MAIN} {REL}><sheets><sheet name="Other" sheetId="1" r:id="rId2"/>'
                           f'<sheet name="{sheet_name}" sheetId="2" r:id="rId1"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                                      '<Relationship Id="rId1" Target="/xl/worksheets/sheet7.xml"/>'
                                      '<Relationship Id="rId2" Target="worksheets/sheet1.xml"/></Relationships>',
        "xl/sharedStrings.xml": f"<sst {MAIN}>{sst}</sst>",
        "xl/worksheets/sheet7.xml": f"<worksheet {MAIN}><sheetData>{sheet_xml}</sheetData></worksheet>",
        "xl/worksheets/sheet1.xml": f"<worksheet {MAIN}><sheetData></sheetData></worksheet>",
    }
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for k, v in parts.items():
            zf.writestr(k, v)
    return buf.getvalue()


FILL_SHEET = workbook(
    '<row r="1"><c r="A1" t="inlineStr"><is><t>Fill status</t></is></c></row>'
    '<row r="2"><c r="A2" t="s"><v>0</v></c><c r="B2" t="s"><v>1</v></c>'
    '<c r="C2" t="s"><v>2</v></c><c r="D2" t="s"><v>2</v></c></row>'
    '<row r="3"><c r="A3" t="s"><v>3</v></c><c r="B3" t="s"><v>4</v></c><c r="C3"><v>10</v></c><c r="D3"><v>9.5</v></c></row>'
    '<row r="5"><c r="B5" t="s"><v>4</v></c><c r="D5"><v>3</v></c></row>',
    ["Local Sales Region 4", "Pack Size", "CS", "ANBA WEST", "TEA 20G"])


def test_headers_are_deduplicated():
    assert header_names(["CS", "CS", None, "CS"]) == ["CS", "CS.1", "Unnamed: 2", "CS.2"]


def test_parse_skips_title_and_keeps_blank_cells():
    rows = parse_sheet(FILL_SHEET, "Sheet1", 2, ["Local Sales Region 4", "Pack Size", "CS", "CS.1"])
    assert rows == [[3, "ANBA WEST", "TEA 20G", "10", "9.5"], [5, None, "TEA 20G", None, "3"]]


def test_missing_header_or_sheet_fails():
    with pytest.raises(ValueError):
        parse_sheet(FILL_SHEET, "Sheet1", 2, ["Town"])
    with pytest.raises(ValueError):
        parse_sheet(FILL_SHEET, "Replenishment", 1, ["Town"])


def test_long_sheets_are_parsed_as_a_stream():
    n = 20_000
    lines = "".join(f'<row r="{r}"><c r="A{r}"><v>{r}</v></c><c r="B{r}"><v>{r}.5</v></c></row>' for r in range(2, n + 2))
    content = workbook(f'<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c></row>{lines}', ["Cases", "Price"])
    tracemalloc.start()
    rows = parse_sheet(content, "Sheet1", 1, ["Price", "Cases"])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(rows) == n and rows[-1] == [n + 1, f"{n + 1}.5", f"{n + 1}"]
    assert peak < 700 * n  # bytes; all elements of the sheet at once would take twice that


def test_read_sheets_in_parallel(spark, tmp_path):
    for i, name in enumerate(["Daily Fill Report 05 Feb 2024_ALL.xlsx", "second one.xlsx"]):
        (tmp_path / f"d{i}").mkdir()
        (tmp_path / f"d{i}" / name).write_bytes(FILL_SHEET)
    (tmp_path / "d0" / "logo.png").write_bytes(b"not a workbook")
    df = read_sheets(spark, str(tmp_path), "Sheet1", 2, ["Pack Size", "CS.1"])
    rows = sorted((r["file_name"], r["row"], r["Pack Size"], r["CS.1"]) for r in df.collect())
    assert rows == [("Daily Fill Report 05 Feb 2024_ALL.xlsx", 3, "TEA 20G", "9.5"),
                    ("Daily Fill Report 05 Feb 2024_ALL.xlsx", 5, "TEA 20G", "3"),
                    ("second one.xlsx", 3, "TEA 20G", "9.5"), ("second one.xlsx", 5, "TEA 20G", "3")]
