"""Reading one named sheet from many ``.xlsx`` workbooks in parallel.

Distributors mail spreadsheets; this reader turns a folder of them into
rows.  Files are listed and loaded by Spark's ``binaryFile`` source, and each
workbook is parsed inside a ``mapInArrow`` task (one file per row, so the
parallelism is per file and nothing passes through the driver).  The parser
reads the Office Open XML parts directly: the workbook's sheet list, shared
strings, inline strings, numbers, booleans and sparse cells.

Rows above ``header_row`` (titles) are skipped; the header row names the
columns, a repeated header ``X`` becoming ``X.1``, ``X.2`` and a blank one
``Unnamed: <index>``.  Requested columns that a sheet lacks fail the job.
Cell values come back as text; callers cast them (see ``sources.facts``).
"""

from __future__ import annotations

import io
import sys
import zipfile
from collections.abc import Iterator, Sequence
from typing import BinaryIO
from xml.etree import ElementTree
from xml.parsers import expat

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
      "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
      "p": "http://schemas.openxmlformats.org/package/2006/relationships"}
BATCH_ROWS = 10_000  # rows sent back to Spark at once


class SheetError(ValueError):
    """A workbook lacks the sheet or a header the job needs."""


def column_index(letters: str) -> int:
    """0-based column number of a cell reference's letters (A -> 0, AA -> 26)."""
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{{{NS['m']}}}t"))


def sheet_rows(content: bytes, sheet: str) -> dict[int, dict[int, str | None]]:
    """Cell text of a sheet by row number, then by 0-based column number (no entry where the sheet has no cell)."""
    zf = zipfile.ZipFile(io.BytesIO(content))
    wb = ElementTree.fromstring(zf.read("xl/workbook.xml"))
    rels = ElementTree.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.findall("p:Relationship", NS)}
    rid = None
    for s in wb.iter(f"{{{NS['m']}}}sheet"):
        if s.get("name") == sheet:
            rid = s.get(f"{{{NS['r']}}}id")
    if rid is None:
        raise SheetError(f"no sheet named {sheet!r}")
    target = targets[rid].lstrip("/")
    part = target if target.startswith("xl/") else f"xl/{target}"
    shared: list[str] = []
    if "xl/sharedStrings.xml" in zf.namelist():
        sst = ElementTree.fromstring(zf.read("xl/sharedStrings.xml"))
        shared = [_text(si) for si in sst.findall("m:si", NS)]
    return _cells(zf.open(part), shared)


def _cells(xml: BinaryIO, shared: list[str]) -> dict[int, dict[int, str | None]]:
    """``sheet_rows`` of a sheet's XML, read as a stream of tags: no element outlives its cell."""
    row_tag, cell_tag, value_tag, inline_tag, text_tag = (f"{NS['m']} {tag}" for tag in ("row", "c", "v", "is", "t"))
    rows: dict[int, dict[int, str | None]] = {}
    columns: dict[str, int] = {}
    cells, column, place, kind, text = {}, 0, 0, None, None

    def start(tag: str, attributes: dict[str, str]) -> None:
        nonlocal cells, column, place, kind, text
        if tag == cell_tag:
            column = place
            if ref := attributes.get("r"):
                letters = ref.rstrip("0123456789")
                if letters not in columns:
                    columns[letters] = column_index(letters)
                column = columns[letters]
            place += 1
            kind = attributes.get("t")
            cells[column] = None
        elif tag == row_tag:
            cells, place = {}, 0
            rows[int(attributes.get("r") or len(rows) + 1)] = cells
        elif tag == inline_tag and kind == "inlineStr":
            cells[column] = ""
        text = None

    def data(some: str) -> None:
        nonlocal text
        text = some if text is None else text + some

    def end(tag: str) -> None:
        nonlocal text
        if tag == value_tag and kind != "inlineStr":
            cells[column] = (text if kind not in ("s", "b") else shared[int(text)] if kind == "s"
                             else "TRUE" if text == "1" else "FALSE")
        elif tag == text_tag and kind == "inlineStr":
            cells[column] += text or ""
        text = None

    parser = expat.ParserCreate(namespace_separator=" ")
    parser.buffer_text = True
    parser.StartElementHandler, parser.CharacterDataHandler, parser.EndElementHandler = start, data, end
    parser.ParseFile(xml)
    return rows


def header_names(header: Sequence[str | None]) -> list[str]:
    """Column names from a header row: repeats get '.1', '.2'; blanks 'Unnamed: i'."""
    seen: dict[str, int] = {}
    names = []
    for i, h in enumerate(header):
        name = f"Unnamed: {i}" if h is None or str(h).strip() == "" else str(h)
        base = name
        while name in seen:
            seen[base] += 1
            name = f"{base}.{seen[base]}"
        seen.setdefault(name, 0)
        names.append(name)
    return names


def parse_sheet(content: bytes, sheet: str, header_row: int, columns: Sequence[str]) -> list[list[str | None]]:
    """Data rows below the header, restricted to ``columns`` (by header name), empty rows skipped."""
    rows = sheet_rows(content, sheet)
    if max(rows, default=0) < header_row:
        raise SheetError(f"sheet {sheet!r} has no header row {header_row}")
    width = max(max(cells, default=-1) for cells in rows.values()) + 1
    header = rows.get(header_row, {})
    names = header_names([header.get(i) for i in range(width)])
    missing = [c for c in columns if c not in names]
    if missing:
        raise SheetError(f"sheet {sheet!r} lacks column(s) {missing}; has {names}")
    idx = [names.index(c) for c in columns]
    out = []
    for n in sorted(rows):
        if n > header_row:
            vals = [*map(rows[n].get, idx)]
            if any(vals):
                out.append([n, *vals])
    return out


def read_sheets(spark: SparkSession, path: str, sheet: str, header_row: int,
                columns: Sequence[str], glob: str = "*.xlsx") -> DataFrame:
    """Rows of one sheet from every workbook under ``path``: path, file_name, row, then ``columns``."""
    columns = list(columns)
    schema = T.StructType([T.StructField("path", T.StringType()), T.StructField("file_name", T.StringType()),
                           T.StructField("row", T.LongType())]
                          + [T.StructField(c, T.StringType()) for c in columns])
    arrow = pa.schema([("path", pa.string()), ("file_name", pa.string()), ("row", pa.int64())] + [(c, pa.string()) for c in columns])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The rows of one workbook at a time, so that a task holds no more than that."""
        for batch in batches:
            for path, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                rows = parse_sheet(content.as_py(), sheet, header_row, columns)
                for start in range(0, len(rows), BATCH_ROWS):
                    some = rows[start:start + BATCH_ROWS]
                    names = [pa.repeat(pa.scalar(x), len(some)) for x in (path, path.rsplit("/", 1)[-1])]
                    yield pa.RecordBatch.from_arrays(
                        names + [pa.array(values, field.type) for values, field in zip(zip(*some), list(arrow)[2:])], schema=arrow)

    # Executors get the parser with the task, so the package need not be installed on them.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
             .option("recursiveFileLookup", "true").load(path))
    return files.select("path", "content").mapInArrow(parse, schema)
