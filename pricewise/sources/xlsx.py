"""Reading ``.xlsx`` workbooks on the executors.

An ``.xlsx`` file is a zip of XML parts.  Files are listed with Spark's
``binaryFile`` source and each one is decoded inside a Python worker by
``mapInPandas`` into a long table of non-blank cells with their cached values
(shared and inline strings, numbers, booleans, date-styled numbers).  Every
later step - finding the header, turning rows into records - is ordinary
Spark grouping over those cells.  ``export_rows`` hands on whole rows instead, with
every column that the sheet's own header names.  Sheets are decoded step by step, so
a task holds the packed file and some rows, however long a sheet is.  A workbook
cannot be split, so parallelism comes from the number of files; large exports are
best landed as Parquet once.
Binary ``.xlsb`` and legacy ``.xls`` files are reported as unreadable.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import sys
import zipfile
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from decimal import Decimal
from itertools import chain, groupby
from operator import itemgetter
from xml.etree import ElementTree as ET
from xml.parsers import expat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

# Functions of this module run inside Python workers; ship them by value so
# executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CELL_SCHEMA = ("path string, sheet_no int, sheet_name string, row_no bigint, col_no int, "
               "cell_ref string, cell_text string, cell_num double, error string")

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "p": "http://schemas.openxmlformats.org/package/2006/relationships"}
_REF = re.compile(r"^([A-Z]+)([0-9]+)$")
# Built-in number formats that display dates or times.
_DATE_FORMATS = set(range(14, 23)) | {45, 46, 47}
_EPOCH = dt.datetime(1899, 12, 30)
CELLS_PER_FRAME = 100_000


def _col_number(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + ord(ch) - 64
    return n


def _text(el) -> str:
    return "".join(t.text or "" for t in el.iter(f"{{{_NS['m']}}}t"))


def _date_styles(z: zipfile.ZipFile) -> set[int]:
    """Indexes of cell styles whose number format shows a date."""
    try:
        root = ET.fromstring(z.read("xl/styles.xml"))
    except KeyError:
        return set()
    custom = set()
    for nf in root.iterfind("m:numFmts/m:numFmt", _NS):
        code = (nf.get("formatCode") or "").lower()
        if re.search(r"[ymdh]", re.sub(r'"[^"]*"|\[[^\]]*\]', "", code)):
            custom.add(int(nf.get("numFmtId")))
    out = set()
    for i, xf in enumerate(root.iterfind("m:cellXfs/m:xf", _NS)):
        fid = int(xf.get("numFmtId", "0"))
        if fid in _DATE_FORMATS or fid in custom:
            out.add(i)
    return out


def _number_text(x: float) -> str:
    """The shortest plain decimal that is the same double."""
    if x.is_integer() and abs(x) < 1e15:
        return str(int(x))
    text = repr(x)
    return format(Decimal(text), "f") if "e" in text else text


# A cell of a plain row: letters and number of its address, its other attributes, its value or text.
_CELL = re.compile(r'<c r="([A-Z]++)([0-9]++)"([^<>/]*+)(?:/>|>(?:<f(?:[^<>]*/>|[^<>]*>[^<]*</f>))?+'
                   r'(?:(?:<v>|<is><t(?: [^<>]*+)?+>)([^<]*+)(?:</v>|</t></is>))?+</c>)')
_ENTITY = re.compile("&(?:#x([0-9a-fA-F]+)|#([0-9]+)|([a-z]+));")
_NAMED = {"amp": "&", "lt": "<", "gt": ">", "quot": '"', "apos": "'"}


def _unescaped(text: str) -> str:
    return _ENTITY.sub(lambda m: _NAMED[m[3]] if m[3] else chr(int(m[1], 16) if m[1] else int(m[2])), text)


def _kind(attributes: str) -> tuple[str, int]:
    """Type and style of a cell, from its attributes as written."""
    found = dict(re.findall(r"""\b([st])\s*=\s*["']([^"']*)["']""", attributes))
    return found.get("t", "n"), int(found.get("s", "0"))


def _parsed_rows(pieces: Iterable[bytes]) -> Iterator[tuple[int, list[tuple[str, str, str]]]]:
    """What ``Workbook.rows`` gives, by an XML parser."""
    parser = expat.ParserCreate()
    parser.buffer_text = True
    found: list[tuple[str, str, str, str]] = []
    cell: dict[str, str] = {}
    text: list[str] = []
    inside = False

    def start(name: str, attributes: dict[str, str]) -> None:
        nonlocal cell, inside
        tag = name.rpartition(":")[2]
        if tag == "c":
            cell = attributes
            text.clear()
        inside = tag in ("v", "t")

    def end(name: str) -> None:
        nonlocal inside
        inside = False
        if name.rpartition(":")[2] == "c" and (m := _REF.match(cell.get("r", ""))):
            found.append((m[2], m[1], f't="{cell.get("t", "n")}" s="{cell.get("s", "0")}"', "".join(text)))

    def data(piece: str) -> None:
        if inside:
            text.append(piece)

    parser.StartElementHandler, parser.EndElementHandler, parser.CharacterDataHandler = start, end, data
    for piece in chain(pieces, [b""]):
        parser.Parse(piece, not piece)
        rows = [list(cells) for _, cells in groupby(found, key=itemgetter(0))]
        found[:] = rows.pop() if rows and piece else []  # the last row may go on in the next piece
        for row in rows:
            yield int(row[0][0]), [c[1:] for c in row]


class Workbook:
    """An open ``.xlsx`` file: its sheets, texts and date styles."""

    def __init__(self, content: bytes) -> None:
        self.zip = zipfile.ZipFile(io.BytesIO(content))
        book = ET.fromstring(self.zip.read("xl/workbook.xml"))
        rels = ET.fromstring(self.zip.read("xl/_rels/workbook.xml.rels"))
        targets = {r.get("Id"): r.get("Target").lstrip("/") for r in rels.iterfind("p:Relationship", _NS)}
        self.sheets = []  # (name, part), in workbook order
        for sh in book.iterfind("m:sheets/m:sheet", _NS):
            part = targets[sh.get(f"{{{_NS['r']}}}id")]
            self.sheets.append((sh.get("name"), part if part.startswith("xl/") else f"xl/{part}"))
        try:
            self.shared = [_text(si) for si in ET.fromstring(self.zip.read("xl/sharedStrings.xml")).iterfind("m:si", _NS)]
        except KeyError:
            self.shared = []
        self.dates = _date_styles(self.zip)
        self.kinds: dict[str, tuple[str, int]] = {}  # type and style by the attributes of a cell

    def check(self, part: str) -> bool:
        """Fail if a sheet is damaged, before any of its cells is handed on.

        True if the sheet is plain: UTF-8 without name prefixes, comments, CDATA
        sections and instructions, so that its tags can be found by their text."""
        plain = True

        def other(*_) -> None:
            nonlocal plain
            plain = False

        def declared(_, encoding: str | None, __) -> None:
            nonlocal plain
            plain &= (encoding or "utf-8").lower() == "utf-8"

        parser = expat.ParserCreate()
        parser.CommentHandler = parser.StartCdataSectionHandler = parser.ProcessingInstructionHandler = other
        parser.StartDoctypeDeclHandler, parser.XmlDeclHandler = other, declared
        with self.zip.open(part) as f:
            start = chunk = f.read(1 << 18)
            while chunk:
                parser.Parse(chunk, False)
                chunk = f.read(1 << 18)
            parser.Parse(b"", True)
        return plain and b"<sheetData" in start

    def rows(self, part: str, plain: bool = False) -> Iterator[tuple[int, list[tuple[str, str, str]]]]:
        """(row, [(column letters, cell attributes, raw value)]) of every row with cells.

        `plain` is what ``check`` said of the sheet. Plain rows are taken apart by one
        expression for all their cells; rows with other content go through the parser."""
        if not plain:
            with self.zip.open(part) as f:
                yield from _parsed_rows(iter(lambda: f.read(1 << 16), b""))
            return
        rest = b""
        with self.zip.open(part) as f:
            while chunk := f.read(1 << 18):
                whole, end, last = (rest + chunk).rpartition(b"</row>")
                rest = last
                if not end:
                    continue
                for row in whole.decode().split("</row>"):
                    row = row[row.index("<row"):]
                    cells = _CELL.findall(row)
                    if len(cells) == row.count("<c") and "\r" not in row:
                        if cells:
                            yield int(cells[0][1]), [(letters, attributes, _unescaped(raw) if "&" in raw else raw)
                                                     for letters, _, attributes, raw in cells]
                    else:
                        yield from _parsed_rows([b"<sheetData>", row.encode(), b"</row></sheetData>"])

    def cells(self, part: str, plain: bool = False) -> Iterator[tuple[int, int, str, str, float | None]]:
        """(row, column, address, text, number) of every non-blank cell of a sheet."""
        for row_no, row in self.rows(part, plain):
            for letters, attributes, raw in row:
                shown, number = self.value(attributes, raw) if raw else (None, None)
                if shown not in (None, ""):
                    yield row_no, _col_number(letters), f"{letters}{row_no}", shown, number

    def value(self, attributes: str, raw: str) -> tuple[str | None, float | None]:
        """Displayed text and, for a plain number, the value of a cell."""
        if attributes not in self.kinds:
            self.kinds[attributes] = _kind(attributes)
        kind, style = self.kinds[attributes]
        if kind == "s":
            return self.shared[int(raw)], None
        if kind in ("inlineStr", "str", "e"):
            return raw, None
        if kind == "b":
            return ("TRUE" if raw == "1" else "FALSE"), None
        x = float(raw)
        if x != x:
            return None, None
        if style in self.dates:
            return (_EPOCH + dt.timedelta(seconds=round(x * 86400))).isoformat(sep=" "), None
        return _number_text(x), x


def decode_xlsx(content: bytes):
    """Yield ``(sheet_no, sheet_name, row_no, col_no, ref, text, num)`` for
    every non-blank cell of a workbook, sheets in workbook order."""
    book = Workbook(content)
    plain = [book.check(part) for _, part in book.sheets]
    for sheet_no, (name, part) in enumerate(book.sheets, start=1):
        for row_no, col_no, ref, text, num in book.cells(part, plain[sheet_no - 1]):
            yield sheet_no, name, row_no, col_no, ref, text, num


def _decode_batches(batches):
    cols = ["path", "sheet_no", "sheet_name", "row_no", "col_no", "cell_ref", "cell_text",
            "cell_num", "error"]
    for pdf in batches:
        for path, content in zip(pdf["path"], pdf["content"]):
            rows = []
            try:
                _require_xlsx(path)
                for cell in decode_xlsx(bytes(content)):
                    rows.append((path, *cell, None))
                    if len(rows) == CELLS_PER_FRAME:
                        yield pd.DataFrame(rows, columns=cols)
                        rows = []
            except Exception as e:  # whatever is wrong with one file must not stop the others
                rows = [(path, *[None] * 7, f"unreadable: {e}")]
            if rows:
                yield pd.DataFrame(rows, columns=cols)


def _require_xlsx(path: str) -> None:
    if not path.lower().endswith(".xlsx"):
        raise ValueError("not an .xlsx workbook")


def _row_batch(path: str, names: list[str], rows: list[tuple[int, list[str | None]]], error: str | None = None) -> pa.RecordBatch:
    """Rows of a sheet, each with a value or null for every name."""
    name = pa.array(names, pa.string()).take(pa.array(np.tile(np.arange(len(names)), len(rows))))
    values = pa.StructArray.from_arrays([name, pa.array([v for _, row in rows for v in row], pa.string())], ["name", "value"])
    fields = pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * len(names)), values)
    return pa.RecordBatch.from_arrays([pa.repeat(path, len(rows)), pa.array([n for n, _ in rows], pa.int64()), fields,
                                       pa.array([error] * len(rows), pa.string())], ["path", "row_no", "fields", "error"])


def _each_file(rows_of: Callable[[str, bytes], Iterator[pa.RecordBatch]], failed: Callable[[str, str], pa.RecordBatch]):
    """Decode every file of some batches; one that cannot be read gives what `failed` makes of the reason."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for path, content in zip(b["path"].to_pylist(), b["content"]):
                try:
                    _require_xlsx(path)
                    yield from rows_of(path, content.as_py())
                except Exception as e:  # whatever is wrong with one file must not stop the others
                    yield failed(path, f"unreadable: {e}")
    return run


def _decode_rows(sheet_name: str, keep: Callable[[str], bool]):
    def sheet_rows(path: str, content: bytes) -> Iterator[pa.RecordBatch]:
        book = Workbook(content)
        part = next((part for name, part in book.sheets if name.strip().lower() == sheet_name.strip().lower()), None)
        if part is None:
            raise ValueError(f"no sheet {sheet_name!r}")
        names: list[str] = []
        places: dict[str, int] = {}
        rows: list[tuple[int, list[str | None]]] = []
        for row_no, cells in book.rows(part, book.check(part)):
            if row_no == 1:
                header = sorted((_col_number(c), c, text) for c, a, raw in cells if raw and (text := book.value(a, raw)[0]))
                kept = [(c, text) for _, c, text in header if keep(text)]
                names, places = [text for _, text in kept], {c: i for i, (c, _) in enumerate(kept)}
                continue
            row, blank = [None] * len(names), True
            for letters, attributes, raw in cells:
                place = places.get(letters)
                if raw and (blank or place is not None) and (text := book.value(attributes, raw)[0]):
                    blank = False
                    if place is not None:
                        row[place] = text
            if not blank:
                rows.append((row_no, row))
            if len(rows) * (len(names) + 1) >= CELLS_PER_FRAME:
                yield _row_batch(path, names, rows)
                rows = []
        yield _row_batch(path, names, rows)

    return _each_file(sheet_rows, lambda path, error: _row_batch(path, [], [(0, [])], error))


def export_rows(files: DataFrame, sheet_name: str, keep: Callable[[str], bool] = bool) -> DataFrame:
    """Rows of the named sheet of every workbook: (path, row_no, fields, error).

    `files` is a ``binaryFile`` frame.  The sheet's first row names its columns, and
    ``fields`` has the name and value of each whose name passes `keep`, in sheet order,
    repeated names too; a blank cell is null.  Letter case and outer white space of the
    sheet's name do not matter.  A file that cannot be read, or has no such sheet, gives
    one row with ``error`` set and no fields."""
    return files.select("path", "content").mapInArrow(
        _decode_rows(sheet_name, keep), "path string, row_no bigint, fields array<struct<name:string,value:string>>, error string")


def _decode_records(columns: list[str], sheet_no: int, header_row: int):
    names = ["path", "row_no", "header", "error", *columns]

    def batch(path: str, rows: list[tuple], header: list[str] | None = None, error: str | None = None) -> pa.RecordBatch:
        values = zip(*rows) if rows else [[]] * (len(columns) + 1)
        row_no, *texts = (pa.array(v, t) for v, t in zip(values, [pa.int64(), *[pa.string()] * len(columns)]))
        return pa.RecordBatch.from_arrays([pa.repeat(path, len(rows)), row_no, pa.array([header] * len(rows), pa.list_(pa.string())),
                                           pa.array([error] * len(rows), pa.string()), *texts], names)

    def records(path: str, content: bytes) -> Iterator[pa.RecordBatch]:
        book = Workbook(content)
        plain = [book.check(part) for _, part in book.sheets]
        if len(plain) < sheet_no:
            return
        places: dict[str, int | None] = {}
        rows: list[tuple] = []
        for row_no, cells in book.rows(book.sheets[sheet_no - 1][1], plain[sheet_no - 1]):
            if row_no == header_row:
                header = sorted((_col_number(c), c, text) for c, a, raw in cells if raw and (text := book.value(a, raw)[0]))
                seen: Counter[str] = Counter()
                for _, letters, text in header:
                    seen[text] += 1
                    name = text if seen[text] == 1 else f"{text}.{seen[text]}"
                    places[letters] = columns.index(name) if name in columns else None
                if header:
                    yield batch(path, [(row_no, *[None] * len(columns))], [text for _, _, text in header])
                continue
            row, blank = [row_no, *[None] * len(columns)], True
            for letters, attributes, raw in cells:
                if raw and letters in places:
                    place = places[letters]
                    if (blank or place is not None) and (text := book.value(attributes, raw)[0]):
                        blank = False
                        if place is not None:
                            row[place + 1] = text
            if not blank:
                rows.append(row)
            if len(rows) * len(names) >= CELLS_PER_FRAME:
                yield batch(path, rows)
                rows = []
        yield batch(path, rows)

    return _each_file(records, lambda path, error: batch(path, [(None,) * (len(columns) + 1)], error=error))


def sheet_records(files: DataFrame, columns: list[str], sheet_no: int = 1, header_row: int = 1) -> DataFrame:
    """Rows of one sheet of every workbook as records: (path, row_no, header, error, *columns).

    The same records as those of ``sheet_table``, without a row per cell in between, so
    nothing is shuffled.  The header row gives a record of its own with its texts as
    ``header``; a file that cannot be read gives one with ``error``."""
    texts = [StructField(c, StringType()) for c in columns]
    schema = StructType([StructField("path", StringType()), StructField("row_no", LongType()),
                         StructField("header", ArrayType(StringType())), StructField("error", StringType()), *texts])
    return files.select("path", "content").mapInArrow(_decode_records(columns, sheet_no, header_row), schema)


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files of a folder with name, size and modification time; the content
    column is pruned, so nothing is read."""
    return (spark.read.format("binaryFile").load(folder)
            .select("path", "modificationTime", "length")
            .withColumn("file_name", F.element_at(F.split("path", "/"), -1)))


def workbook_cells(files: DataFrame) -> DataFrame:
    """Non-blank cells of the workbooks in ``files`` (a ``binaryFile`` frame
    with ``path`` and ``content``), decoded one file per task.  Files that
    cannot be decoded give one row with ``error`` set."""
    return files.select("path", "content").mapInPandas(_decode_batches, CELL_SCHEMA)


def workbook_files(spark: SparkSession, folder: str, keep=None) -> DataFrame:
    """The ``binaryFile`` frame of a folder, of files whose name passes ``keep`` (a
    function of the file-name column).  The filter runs before any content is decoded."""
    files = spark.read.format("binaryFile").load(folder).withColumn(
        "file_name", F.element_at(F.split("path", "/"), -1))
    return files if keep is None else files.filter(keep(F.col("file_name")))


def read_workbooks(spark: SparkSession, folder: str, keep=None) -> DataFrame:
    """Cells of the workbooks of a folder whose file name passes ``keep``."""
    return workbook_cells(workbook_files(spark, folder, keep))


def sheet_table(cells: DataFrame, columns: list[str], sheet_no: int = 1,
                header_row: int = 1) -> DataFrame:
    """Rows of one sheet as records named by its header row, every value as
    text.  ``columns`` picks header names; absent ones are null.  Of columns
    with one name the leftmost has it, the others are called ``name.2`` and so on."""
    sheet = cells.filter((F.col("sheet_no") == sheet_no) & F.col("error").isNull())
    header = sheet.filter(F.col("row_no") == header_row).select(
        "path", "col_no", F.col("cell_text").alias("_name"))
    nth = F.row_number().over(Window.partitionBy("path", "_name").orderBy("col_no"))
    header = header.withColumn("_nth", nth).select(
        "path", "col_no", F.when(F.col("_nth") == 1, F.col("_name"))
        .otherwise(F.concat_ws(".", "_name", "_nth")).alias("_name"))
    body = sheet.filter(F.col("row_no") > header_row).join(header, ["path", "col_no"])
    rows = body.groupBy("path", "row_no").agg(
        F.map_from_entries(F.collect_list(F.struct("_name", "cell_text"))).alias("_r"))
    return rows.select("path", "row_no", *[F.col("_r")[c].alias(c) for c in columns])
