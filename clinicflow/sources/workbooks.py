"""Spreadsheet (XLSX) workbooks, read and written on the executors.

Spark has no spreadsheet source, so this module adds one.  A workbook is a ZIP file with one
XML document per sheet; both are streamed, so neither side ever holds a file or a sheet in memory:

* reading: the ``workbook`` data source lists the files and gives each task some of them, or a share
  of the rows of a large one; a task reads rows straight from shared storage, with their file name
  and sheet row number;
* writing: every group (a feed and month, say) is split into parts of at most 1,048,575 data
  rows, the sheet's limit, numbered exactly with per-partition counts, so no group has to
  fit in one task.  The tasks that hold the rows turn them into XML; one task for each workbook
  then only joins and packs these texts.
"""

from __future__ import annotations

import datetime as dt
import decimal
import fnmatch
import io
import math
import os
import re
import uuid
import xml.etree.ElementTree as ET
import zipfile
import zlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import groupby
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from clinicflow.operators.tables import broadcast_if_small
from clinicflow.schemas import string_schema
from clinicflow.session import checkpoint_dir

SHEET_ROW_LIMIT = 1_048_576
DATA_ROW_LIMIT = SHEET_ROW_LIMIT - 1  # the header takes row 1
EXCEL_EPOCH = dt.datetime(1899, 12, 30)
MICROS_PER_DAY = 86_400_000_000
#: Bytes of workbooks that one task reads (a second or so of work), and rows that it hands on at once.
TASK_BYTES, BATCH_ROWS = 1 << 20, 10_000
#: Tasks that share one large workbook.  Each has to unpack what lies before its share, which takes little
#: time beside reading cells.
MOST_SHARES = 12
#: Rows turned into XML at a time.
XML_ROWS = 500

_MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
_CELL, _INLINE, _TEXT, _VALUE = (f"{{{_MAIN_NS}}}{tag}" for tag in ("c", "is", "t", "v"))
_PKG_REL_NS = "http://schemas.openxmlformats.org/package/2006/relationships"

_CONTENT_TYPES = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
    '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
    '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.'
    'relationships+xml"/><Default Extension="xml" ContentType="application/xml"/>'
    '<Override PartName="/xl/workbook.xml" ContentType="application/vnd.openxmlformats-'
    'officedocument.spreadsheetml.sheet.main+xml"/>'
    '<Override PartName="/xl/worksheets/sheet1.xml" ContentType="application/vnd.'
    'openxmlformats-officedocument.spreadsheetml.worksheet+xml"/>'
    '<Override PartName="/xl/styles.xml" ContentType="application/vnd.openxmlformats-'
    'officedocument.spreadsheetml.styles+xml"/></Types>')
_ROOT_RELS = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
    f'<Relationships xmlns="{_PKG_REL_NS}"><Relationship Id="rId1" '
    f'Type="{_REL_NS}/officeDocument" Target="xl/workbook.xml"/></Relationships>')
_WORKBOOK = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
    f'<workbook xmlns="{_MAIN_NS}" xmlns:r="{_REL_NS}"><sheets>'
    '<sheet name="Sheet1" sheetId="1" r:id="rId1"/></sheets></workbook>')
_WORKBOOK_RELS = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
    f'<Relationships xmlns="{_PKG_REL_NS}">'
    f'<Relationship Id="rId1" Type="{_REL_NS}/worksheet" Target="worksheets/sheet1.xml"/>'
    f'<Relationship Id="rId2" Type="{_REL_NS}/styles" Target="styles.xml"/></Relationships>')
# cell styles: 0 general, 1 date (built-in format 14), 2 date and time (format 164)
_STYLES = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
    f'<styleSheet xmlns="{_MAIN_NS}">'
    '<numFmts count="1"><numFmt numFmtId="164" formatCode="yyyy-mm-dd hh:mm:ss"/></numFmts>'
    '<fonts count="1"><font><sz val="11"/><name val="Calibri"/></font></fonts>'
    '<fills count="2"><fill><patternFill patternType="none"/></fill>'
    '<fill><patternFill patternType="gray125"/></fill></fills>'
    '<borders count="1"><border><left/><right/><top/><bottom/><diagonal/></border></borders>'
    '<cellStyleXfs count="1"><xf numFmtId="0" fontId="0" fillId="0" borderId="0"/></cellStyleXfs>'
    '<cellXfs count="3"><xf numFmtId="0" fontId="0" fillId="0" borderId="0" xfId="0"/>'
    '<xf numFmtId="14" fontId="0" fillId="0" borderId="0" xfId="0" applyNumberFormat="1"/>'
    '<xf numFmtId="164" fontId="0" fillId="0" borderId="0" xfId="0" applyNumberFormat="1"/>'
    '</cellXfs></styleSheet>')

# characters XML 1.0 cannot carry, and literal escape look-alikes, are written _xHHHH_
_NEEDS_ESCAPE = re.compile("[\x00-\x08\x0b\x0c\x0e-\x1f\ufffe\uffff]|_x[0-9A-Fa-f]{4}_")
_ESCAPE_SEQUENCE = re.compile("_x([0-9A-Fa-f]{4})_")
_PLAIN = re.compile("[^\x00-\x08\x0b-\x1f&<>_\ufffe\uffff]*")
_ROW_START = re.compile(rb"<row[\s/>]")


def column_letters(index: int) -> str:
    """Spreadsheet column name of a 0-based index: 0 -> A, 26 -> AA."""
    name = ""
    index += 1
    while index:
        index, rem = divmod(index - 1, 26)
        name = chr(65 + rem) + name
    return name


def column_index(ref: str) -> int:
    """0-based column index of a cell reference such as ``AB12``."""
    return _letters_index(ref.rstrip("0123456789"))


@lru_cache(maxsize=1 << 15)
def _letters_index(ref: str) -> int:
    n = 0
    for ch in ref:
        if "A" <= ch <= "Z":
            n = n * 26 + (ord(ch) - 64)
        elif "a" <= ch <= "z":
            n = n * 26 + (ord(ch) - 96)
        else:
            break
    return n - 1


def _escape_text(s: str) -> str:
    if _PLAIN.fullmatch(s):
        return s
    s = _NEEDS_ESCAPE.sub(
        lambda m: "_x005F" + m.group(0) if len(m.group(0)) > 1 else f"_x{ord(m.group(0)):04X}_",
        s)
    return (s.replace("&", "&amp;").replace("<", "&lt;").replace(">", "&gt;")
             .replace("\r", "&#13;"))


def _unescape_text(s: str) -> str:
    return _ESCAPE_SEQUENCE.sub(lambda m: chr(int(m.group(1), 16)), s) if "_x" in s else s


def _serial_from_datetime(v: dt.datetime) -> str:
    delta = v - EXCEL_EPOCH
    micros = (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds
    return repr(micros / MICROS_PER_DAY)


def _cell(ref: str, value, kind: str) -> str:
    if value is None:
        return ""
    if kind == "string":
        return (f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">'
                f'{_escape_text(value)}</t></is></c>')
    if kind == "bool":
        return f'<c r="{ref}" t="b"><v>{1 if value else 0}</v></c>'
    if kind == "date":
        return f'<c r="{ref}" s="1"><v>{(value - EXCEL_EPOCH.date()).days}</v></c>'
    if kind == "timestamp":
        return f'<c r="{ref}" s="2"><v>{_serial_from_datetime(value)}</v></c>'
    if isinstance(value, float) and not math.isfinite(value):
        return (f'<c r="{ref}" t="inlineStr"><is><t>{value!r}</t></is></c>')
    return f'<c r="{ref}"><v>{value!r}</v></c>'


def _kind(dtype: pa.DataType) -> str:
    if pa.types.is_string(dtype) or pa.types.is_large_string(dtype):
        return "string"
    if pa.types.is_boolean(dtype):
        return "bool"
    if pa.types.is_date(dtype):
        return "date"
    if pa.types.is_timestamp(dtype):
        return "timestamp"
    return "number"


def rows_xml(batch: pa.RecordBatch, first: int) -> str:
    """The sheet rows of a batch, the first of them in sheet row ``first``."""
    kinds = [_kind(f.type) for f in batch.schema]
    letters = [column_letters(i) for i in range(len(kinds))]
    out = []
    for r, values in enumerate(zip(*(column.to_pylist() for column in batch.columns)), first):
        out.append(f'<row r="{r}">')
        out += [_cell(f"{letter}{r}", v, kind) for letter, v, kind in zip(letters, values, kinds)
                if v is not None]
        out.append("</row>")
    return "".join(out)


class WorkbookWriter:
    """A one-sheet workbook written to a binary stream as its rows arrive.

    Memory holds one batch of rows, however long the sheet becomes.
    """

    def __init__(self, out: BinaryIO, schema: pa.Schema):
        self.rows = 0
        self._zip = zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED, compresslevel=1)
        for name, text in (("[Content_Types].xml", _CONTENT_TYPES), ("_rels/.rels", _ROOT_RELS),
                           ("xl/workbook.xml", _WORKBOOK),
                           ("xl/_rels/workbook.xml.rels", _WORKBOOK_RELS), ("xl/styles.xml", _STYLES)):
            self._zip.writestr(name, text)
        self._sheet = self._zip.open("xl/worksheets/sheet1.xml", "w", force_zip64=True)
        headings = "".join(_cell(f"{column_letters(i)}1", name, "string") for i, name in enumerate(schema.names))
        self._sheet.write(('<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
                           f'<worksheet xmlns="{_MAIN_NS}"><sheetData><row r="1">{headings}</row>').encode())

    def write(self, batch: pa.RecordBatch) -> None:
        """Append rows below those written before."""
        self.write_xml(rows_xml(batch, self.rows + 2).encode(), batch.num_rows)

    def write_xml(self, xml: bytes, rows: int) -> None:
        """Append rows already made by :func:`rows_xml`; their numbers must go on from those before."""
        self.rows += rows
        self._sheet.write(xml)

    def close(self) -> None:
        self._sheet.write(b"</sheetData></worksheet>")
        self._sheet.close()
        self._zip.close()


def _first_sheet_path(zf: zipfile.ZipFile) -> str:
    try:
        wb = ET.fromstring(zf.read("xl/workbook.xml"))
        sheet = wb.find(f"{{{_MAIN_NS}}}sheets/{{{_MAIN_NS}}}sheet")
        rid = sheet.get(f"{{{_REL_NS}}}id")
        rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
        for rel in rels:
            if rel.get("Id") == rid:
                target = rel.get("Target").lstrip("/")
                return target if target.startswith("xl/") else "xl/" + target
    except KeyError:
        pass
    return "xl/worksheets/sheet1.xml"


def _elements(stream: BinaryIO, tag: str) -> Iterator[ET.Element]:
    """The elements of one tag as they are read; each is forgotten before the next."""
    parent = None
    for event, element in ET.iterparse(stream, events=("start", "end")):
        if event == "start" and element.tag != tag and parent is None:
            outermost = element
        if event == "start" and element.tag == tag and parent is None:
            parent = outermost
        if event == "end" and element.tag == tag:
            yield element
            parent.clear()


def _rows_between(sheet: BinaryIO, start: int, end: int) -> Iterator[bytes]:
    """The XML of the rows that begin between two byte positions of a sheet."""
    at, text, inside, last = 0, b"", False, False
    while not last and (chunk := sheet.read(1 << 20)):
        text += chunk
        close = text.find(b"</sheetData")
        if last := close >= 0:
            text = text[:close]
        if not inside and (found := _ROW_START.search(text, max(start - at, 0))):
            if at + found.start() >= end:
                return
            inside, at, text = True, at + found.start(), text[found.start():]
        if inside and (found := _ROW_START.search(text, max(end - at, 0))):
            yield text[: found.start()]
            return
        whole = len(text) if last else max(len(text) - 16, 0)  # a tag may go on in the next chunk
        if inside:
            yield text[:whole]
        at, text = at + whole, text[whole:]


def _row_elements(zf: zipfile.ZipFile, share: int, shares: int) -> Iterator[ET.Element]:
    """The heading row of the first sheet, then one share of its rows.

    Rows are dealt out by where they begin in the sheet's text.  Where they cannot be told apart
    there (prefixed tags) or do not carry their number, the first share has all of them.
    """
    path, row_tag = _first_sheet_path(zf), f"{{{_MAIN_NS}}}row"
    with zf.open(path) as sheet:
        rows = _elements(sheet, row_tag)
        heading = next(rows, None)
        if heading is None:
            return
        numbered = heading.get("r") is not None
        yield heading
        with zf.open(path) as again:
            text = again.read(1 << 16)
        root = re.search(rb"<worksheet[^>]*>", text)
        first = _ROW_START.search(text)
        if shares == 1 or not (numbered and root and first):
            if share == 0:
                yield from rows
            return
    size = zf.getinfo(path).file_size
    start, end = (size * i // shares for i in (share, share + 1))
    parser = ET.XMLPullParser(("end",))
    parser.feed(text[: root.end()] + b"<sheetData>")
    with zf.open(path) as sheet:
        # the heading row is the first one and was given above
        for text in _rows_between(sheet, max(start, first.end()), end):
            parser.feed(text)
            for _, element in parser.read_events():
                if element.tag == row_tag:
                    yield element
                    element.clear()


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in zf.namelist():
        return []
    with zf.open("xl/sharedStrings.xml") as stream:
        return [_unescape_text("".join(t.text or "" for t in si.iter(f"{{{_MAIN_NS}}}t")))
                for si in _elements(stream, f"{{{_MAIN_NS}}}si")]


def _convert(raw, cell_type: str | None, dtype: T.DataType):
    """A cell's text (or shared string) as a value of the target Spark type."""
    if raw is None:
        return None
    if isinstance(dtype, T.StringType):
        if cell_type in ("s", "inlineStr", "str"):
            return raw
        if cell_type == "b":
            return "TRUE" if raw == "1" else "FALSE"
        f = float(raw)
        return str(int(f)) if f.is_integer() and "e" not in raw.lower() else raw
    if cell_type in ("s", "inlineStr", "str"):
        text = raw.strip()
        if text == "":
            return None
        if isinstance(dtype, T.DateType):
            return dt.date.fromisoformat(text[:10])
        if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
            return dt.datetime.fromisoformat(text)
        if isinstance(dtype, T.BooleanType):
            return text.lower() in ("true", "1")
        raw = text
    if isinstance(dtype, T.BooleanType):
        return raw in ("1", "true", "TRUE")
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return int(decimal.Decimal(raw))
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return float(raw)
    if isinstance(dtype, T.DecimalType):
        return decimal.Decimal(raw)
    if isinstance(dtype, T.DateType):
        return EXCEL_EPOCH.date() + dt.timedelta(days=math.floor(float(raw)))
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        # a serial day number carries about a microsecond of noise: keep milliseconds
        millis = int((decimal.Decimal(raw) * (MICROS_PER_DAY // 1000)).to_integral_value(
            rounding=decimal.ROUND_HALF_EVEN))
        return EXCEL_EPOCH + dt.timedelta(milliseconds=millis)
    return raw


def _cells(row: ET.Element, strings: list[str]) -> dict[int, tuple[str | None, str | None]]:
    """Text and cell type of a sheet row's cells by column."""
    cells, col = {}, -1
    for c in row.iterfind(_CELL):
        ref = c.get("r")
        col = column_index(ref) if ref else col + 1
        ctype = c.get("t")
        if ctype == "inlineStr":
            node = c.find(_INLINE)
            if node is not None and len(node) == 1 and node[0].tag == _TEXT:
                raw = _unescape_text(node[0].text or "")
            else:
                raw = None if node is None else _unescape_text(
                    "".join(t.text or "" for t in node.iter(_TEXT)))
        else:
            v = c.find(_VALUE)
            raw = v.text if v is not None else None
            if ctype == "s" and raw is not None:
                raw = strings[int(raw)]
            elif ctype == "str" and raw is not None:
                raw = _unescape_text(raw)
        cells[col] = (raw, ctype)
    return cells


def decode_workbook(file: BinaryIO, schema: T.StructType, by_position: bool = False,
                    share: int = 0, shares: int = 1) -> Iterator[tuple[int, list]]:
    """(sheet row number, values by schema field) for every data row of the first sheet.

    Fields are found by their heading, or by position whatever the headings say; the sheet
    must then have as many columns as the schema.  Rows are read as they are asked for; only the
    table of shared strings, if the file has one, is held whole.  Of several ``shares``, each has
    other rows and all together have every row once.
    """
    with zipfile.ZipFile(file) as zf:
        strings = _shared_strings(zf)
        positions: list[int] | None = None
        last_row = 0
        for elem in _row_elements(zf, share, shares):
            if share and elem.get("r") is None and positions is not None:
                raise ValueError("some rows of the sheet have no number")
            number = int(elem.get("r") or last_row + 1)
            last_row = number
            cells = _cells(elem, strings)
            if positions is None:
                header = {str(v[0]): k for k, v in cells.items() if v[0] is not None}
                lower = {k.lower(): i for k, i in header.items()}
                positions = [header.get(f.name, lower.get(f.name.lower(), -1))
                             for f in schema.fields]
                if by_position:
                    positions = list(range(len(schema.fields)))
                    if max(cells, default=-1) + 1 != len(positions):
                        raise ValueError(f"expected {len(positions)} columns, found "
                                         f"{max(cells, default=-1) + 1}")
                continue
            values = []
            for f, pos in zip(schema.fields, positions):
                raw, ctype = cells.get(pos, (None, None))
                values.append(_convert(raw, ctype, f.dataType))
            yield number, values


def _arrow_type(dtype: T.DataType) -> pa.DataType:
    mapping = {T.StringType: pa.string(), T.LongType: pa.int64(), T.IntegerType: pa.int32(),
               T.DoubleType: pa.float64(), T.FloatType: pa.float32(), T.BooleanType: pa.bool_(),
               T.DateType: pa.date32(), T.TimestampNTZType: pa.timestamp("us"),
               T.ShortType: pa.int16(), T.ByteType: pa.int8(), T.BinaryType: pa.binary()}
    if isinstance(dtype, T.TimestampType):
        return pa.timestamp("us", tz="UTC")
    if isinstance(dtype, T.DecimalType):
        return pa.decimal128(dtype.precision, dtype.scale)
    return mapping[type(dtype)]


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers, once per session."""
    flag = "clinicflow.package.shipped"
    if spark.conf.get(flag, "false") == "true":
        return
    import tempfile
    import clinicflow

    root = os.path.dirname(os.path.abspath(clinicflow.__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="clinicflow-pkg-"), "clinicflow.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(root):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(root)))
    spark.sparkContext.addPyFile(archive)
    spark.conf.set(flag, "true")


@dataclass
class WorkbookFiles(InputPartition):
    """The workbooks that one task reads, one after another, or its share of a large one."""

    paths: list[str]
    share: int = 0
    shares: int = 1


class WorkbookReader(DataSourceReader):
    """Reads the first sheet of workbooks under ``path`` as ``schema``."""

    def __init__(self, path: str, schema: T.StructType, by_position: bool):
        self.path, self.schema, self.by_position = path, schema, by_position

    def partitions(self) -> list[WorkbookFiles]:
        parts, size = [], TASK_BYTES
        for path, length in workbook_files(self.path):
            shares = min(length // TASK_BYTES, MOST_SHARES)
            if shares > 1:
                parts += [WorkbookFiles([path], i, shares) for i in range(shares)]
                size = TASK_BYTES
                continue
            if size >= TASK_BYTES:
                parts.append(WorkbookFiles([]))
                size = 0
            parts[-1].paths.append(path)
            size += length
        return parts or [WorkbookFiles([])]

    def read(self, partition: WorkbookFiles) -> Iterator[pa.RecordBatch]:
        arrow = pa.schema([pa.field(f.name, _arrow_type(f.dataType)) for f in self.schema])
        fields = T.StructType(self.schema.fields[2:])
        rows = ((path, number, *values) for path in partition.paths
                for number, values in self._decode(path, fields, partition))
        while batch := [row for _, row in zip(range(BATCH_ROWS), rows)]:
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*batch), arrow)], schema=arrow)

    def _decode(self, path: str, fields: T.StructType,
                part: WorkbookFiles) -> Iterator[tuple[int, list]]:
        filesystem, inner = filesystem_for(path)
        with filesystem.open_input_file(inner) as file:
            yield from decode_workbook(file, fields, self.by_position, part.share, part.shares)


class WorkbookSource(DataSource):
    """``spark.read.format("workbook").load(path)``.

    Columns are ``file_name``, ``row_ordinal`` (sheet row number, 2 for the first data row) and the
    sheet's own.  Without a schema, these are text under the headings of the first file.  With
    the option ``byPosition``, the headings may say anything.
    """

    @classmethod
    def name(cls) -> str:
        return "workbook"

    def schema(self) -> T.StructType:
        for path, _ in workbook_files(self.options["path"]):
            filesystem, inner = filesystem_for(path)
            with filesystem.open_input_file(inner) as file:
                return with_place(string_schema(workbook_headings(file)))
        raise FileNotFoundError(f"no workbook under {self.options['path']}")

    def reader(self, schema: T.StructType) -> WorkbookReader:
        by_position = self.options.get("byPosition", "false").lower() == "true"
        return WorkbookReader(self.options["path"], schema, by_position)


def workbook_headings(file: BinaryIO) -> list[str]:
    """The texts in the first row of the first sheet."""
    every = T.StructType([T.StructField(str(i), T.StringType()) for i in range(16_384)])
    with zipfile.ZipFile(file) as zf:
        strings = _shared_strings(zf)
        with zf.open(_first_sheet_path(zf)) as sheet:
            for row in _elements(sheet, f"{{{_MAIN_NS}}}row"):
                cells = _cells(row, strings)
                return [_convert(*cells.get(i, (None, None)), every[i].dataType) or f"column_{i + 1}"
                        for i in range(max(cells, default=-1) + 1)]
    return []


def with_place(schema: T.StructType) -> T.StructType:
    """A sheet's columns after those for its file name and row number."""
    return T.StructType([T.StructField("file_name", T.StringType(), True),
                         T.StructField("row_ordinal", T.LongType(), True), *schema.fields])


def workbook_files(path: str) -> list[tuple[str, int]]:
    """Path and size of each workbook at ``path``: a file, a folder with all below it, or a glob."""
    from pyarrow import fs as pafs

    filesystem, inner = filesystem_for(path)
    prefix = path[: len(path) - len(inner)] if path.endswith(inner) else "file:"
    fixed = re.split(r"[*?\[]", inner)[0]
    start = inner if fixed == inner else fixed.rpartition("/")[0]
    info = filesystem.get_file_info(start)
    if info.type == pafs.FileType.File:
        return [(prefix + info.path, info.size)]
    if info.type == pafs.FileType.NotFound:
        raise FileNotFoundError(path)
    found = filesystem.get_file_info(pafs.FileSelector(start, recursive=True))
    return sorted((prefix + x.path, x.size) for x in found
                  if x.type == pafs.FileType.File and x.path.endswith(".xlsx") and (
                      start == inner or fnmatch.fnmatch(x.path, inner)
                      or fnmatch.fnmatch(x.path, f"{inner}/*")))


def read_workbooks(spark: SparkSession, path: str, schema: T.StructType,
                   by_position: bool = False) -> DataFrame:
    """Read every workbook under ``path`` (a file, folder or glob) into one table.

    Columns: ``file_name``, ``row_ordinal`` (sheet row number, 2 for the first data
    row), then ``schema``'s fields matched to the header by name, or ``by_position``.  Cells are
    converted to the schema's types; empty cells are null.
    """
    ship_package(spark)
    spark.dataSource.register(WorkbookSource)
    return (spark.read.format("workbook").schema(with_place(schema))
            .option("byPosition", str(by_position).lower()).load(path))


def filesystem_for(path: str):
    """A pyarrow filesystem and the path within it, for a plain path or a URI."""
    from pyarrow import fs as pafs
    if path.startswith("file:"):
        return pafs.LocalFileSystem(), "/" + path[len("file:"):].lstrip("/")
    if "://" in path:
        return pafs.FileSystem.from_uri(path)
    return pafs.LocalFileSystem(), os.path.abspath(path)


def _sheet_parts(df: DataFrame, by: list[str], columns: list[str], max_rows: int) -> DataFrame:
    """Rows with ``_part`` and ``_row``: the workbook of its group a row goes to, and its place.

    Each group's rows are numbered 0..n-1 without gathering the group: rows are sorted by group
    within their partition and checkpointed, counted per (group, partition), and given
    ``offset + place in partition``.  Part ``k`` holds numbers ``(k-1)*max_rows ..
    k*max_rows-1``, so every part but the last is full and a group takes the fewest workbooks.
    """
    checkpoint_dir(df.sparkSession)
    data = df.select(*[F.col(c).cast("string").alias(c) for c in by], *columns)
    data = data.sortWithinPartitions(*by).checkpoint(eager=True)
    data = data.withColumns({"_pid": F.spark_partition_id(),
                             "_mid": F.monotonically_increasing_id()})
    stats = data.groupBy(*by, "_pid").agg(F.count(F.lit(1)).alias("_n"),
                                          F.min("_mid").alias("_first"))
    # one row per group and input partition; its window holds one group's partitions
    before = Window.partitionBy(*by).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    keys = [f"_key{i}" for i in range(len(by))]
    stats = stats.select(*[F.col(c).alias(k) for c, k in zip(by, keys)],
                         F.col("_pid").alias("_stat_pid"), "_offset", "_first")
    cond = [F.col(c).eqNullSafe(F.col(k)) for c, k in zip(by, keys)]
    cond.append(F.col("_pid") == F.col("_stat_pid"))
    joined = data.join(broadcast_if_small(stats), cond)
    place = F.col("_offset") + F.col("_mid") - F.col("_first")
    return joined.select(*by, (F.floor(place / F.lit(max_rows)) + 1).cast("int").alias("_part"),
                         place.alias("_row"), *columns)


def _write_parts(df: DataFrame, by: Sequence[str], columns: Sequence[str] | None, max_rows: int,
                 target: Callable[[list, int], str]) -> DataFrame:
    """Write the workbooks when the result, their manifest, is computed.

    ``target`` names the file of a group's part, so a retried task rewrites the same file.  It is
    written under another name first and appears whole or not at all.
    """
    ship_package(df.sparkSession)
    by = list(by)
    columns = list(columns or [c for c in df.columns if c not in by])
    keys = [*by, "_part"]
    manifest_schema = T.StructType(
        [T.StructField(c, T.StringType(), True) for c in by]
        + [T.StructField("part", T.IntegerType(), True),
           T.StructField("rows", T.LongType(), True),
           T.StructField("file_name", T.StringType(), True)])
    manifest = pa.schema([pa.field(f.name, _arrow_type(f.dataType)) for f in manifest_schema])

    def to_xml(batches):
        """Neighbouring rows of one part as packed XML, with the part's key and the first row's place."""
        for batch in batches:
            at, values = 0, zip(*(batch.column(k).to_pylist() for k in [*keys, "_row"]))
            # places that follow each other differ from the rows' numbers by the same amount
            runs = groupby(enumerate(values), key=lambda x: (x[1][:-1], x[1][-1] - x[0]))
            for (key, _), run in runs:
                end = at + sum(1 for _ in run)
                for start in range(at, end, XML_ROWS):
                    rows = batch.slice(start, min(XML_ROWS, end - start))
                    place = rows.column("_row")[0].as_py()
                    xml = zlib.compress(rows_xml(rows.select(columns), place % max_rows + 2).encode(), 1)
                    yield pa.record_batch([pa.array([v], f.type) for v, f in zip(
                        (*key, place, rows.num_rows, xml), block)], schema=block)
                at = end

    def write(batches):
        blocks = (row for batch in batches for row in zip(*batch.columns))
        for key, rows in groupby(blocks, key=lambda row: [v.as_py() for v in row[:-3]]):
            path = target(key[:-1], key[-1])
            filesystem, inner = filesystem_for(path)
            filesystem.create_dir(os.path.dirname(inner), recursive=True)
            unfinished = f"{inner}.{uuid.uuid4().hex}.tmp"
            with filesystem.open_output_stream(unfinished) as out:
                workbook = WorkbookWriter(out, headings)
                for *_, n, xml in rows:
                    workbook.write_xml(zlib.decompress(xml.as_py()), n.as_py())
                workbook.close()
            filesystem.move(unfinished, inner)
            yield pa.record_batch([pa.array([v], f.type) for v, f in zip(
                (*key, workbook.rows, path), manifest)], schema=manifest)

    block_schema = T.StructType(
        [T.StructField(c, T.StringType(), True) for c in by]
        + [T.StructField("_part", T.IntegerType()), T.StructField("_row", T.LongType()),
           T.StructField("_rows", T.LongType()), T.StructField("_xml", T.BinaryType())])
    headings = pa.schema([(c, pa.string()) for c in columns])
    block = pa.schema([pa.field(f.name, _arrow_type(f.dataType)) for f in block_schema])
    parts = _sheet_parts(df, by, columns, max_rows).sortWithinPartitions(*keys, "_row")
    blocks = parts.mapInArrow(to_xml, block_schema)
    return blocks.repartition(*keys).sortWithinPartitions(*keys, "_row").mapInArrow(write, manifest_schema)


def write_workbooks(df: DataFrame, folder: str, by: Sequence[str],
                    columns: Sequence[str] | None = None,
                    max_rows: int = DATA_ROW_LIMIT) -> DataFrame:
    """Write one or more workbooks per group of ``by`` and return the manifest.

    ``folder`` must be new.  Manifest columns: the ``by`` columns, ``part``, ``rows`` and ``file_name``.
    """
    from pyarrow import fs as pafs

    from clinicflow.sources.publish import partition_dir

    spark, by, root = df.sparkSession, list(by), folder.rstrip("/")
    fs, base = filesystem_for(folder)
    if fs.get_file_info(base).type != pafs.FileType.NotFound:
        raise FileExistsError(f"workbook folder already exists: {folder}")
    manifest = _write_parts(df, by, columns, max_rows, lambda group, part: (
        f"{root}/{partition_dir(dict(zip(by, group)))}/part-{part:05d}.xlsx"))
    manifest.write.mode("errorifexists").parquet(f"{root}/_manifest")
    return spark.read.schema(manifest.schema).parquet(f"{root}/_manifest")


def replace_workbooks(df: DataFrame, folder: str, name: str, manifest_path: str,
                      max_rows: int = DATA_ROW_LIMIT) -> DataFrame:
    """Write ``<name>.xlsx`` in ``folder`` for every value of the column ``name``; return the manifest.

    Earlier files of the same names are replaced.  Rows beyond a sheet's limit go on in
    ``<name>-2.xlsx`` and so on; the manifest, written to the new folder ``manifest_path``, lists
    the workbooks that hold the present rows.
    """
    root = folder.rstrip("/")
    manifest = _write_parts(df, [name], None, max_rows, lambda group, part: (
        f"{root}/{group[0]}{f'-{part}' if part > 1 else ''}.xlsx"))
    manifest.write.parquet(manifest_path)
    return df.sparkSession.read.schema(manifest.schema).parquet(manifest_path)


def write_empty_workbook(path: str, columns: Sequence[str]) -> None:
    """A workbook with headings only, replacing an earlier one."""
    filesystem, inner = filesystem_for(path)
    filesystem.create_dir(os.path.dirname(inner), recursive=True)
    with filesystem.open_output_stream(inner) as out:
        WorkbookWriter(out, pa.schema([(c, pa.string()) for c in columns])).close()
