"""Decoding of .xlsx parts: shared and inline strings, cached formula values,
booleans, serial dates and sparse cells.  The workbook is made up for the test."""

from __future__ import annotations

import io
import tracemalloc
import zipfile

from pyspark.sql import functions as F

from pricewise.sources import exports, xlsx

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG = "http://schemas.openxmlformats.org/package/2006/relationships"


def _workbook() -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml",
                   f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets>'
                   '<sheet name="Notes" sheetId="1" r:id="rId1"/>'
                   '<sheet name="Rate Card Q3, 2026" sheetId="2" r:id="rId2"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   f'<Relationships xmlns="{PKG}">'
                   '<Relationship Id="rId1" Type="ws" Target="worksheets/sheet1.xml"/>'
                   '<Relationship Id="rId2" Type="ws" Target="/xl/worksheets/sheet2.xml"/></Relationships>')
        z.writestr("xl/sharedStrings.xml",
                   f'<sst xmlns="{MAIN}"><si><t>Promo Group (PPG)</t></si>'
                   '<si><r><t>59 / </t></r><r><t>2F1</t></r></si></sst>')
        z.writestr("xl/styles.xml",
                   f'<styleSheet xmlns="{MAIN}"><cellXfs><xf numFmtId="0"/><xf numFmtId="14"/></cellXfs></styleSheet>')
        z.writestr("xl/worksheets/sheet1.xml",
                   f'<worksheet xmlns="{MAIN}"><sheetData><row r="1"><c r="A1" t="inlineStr"><is><t>read me</t></is></c>'
                   '</row></sheetData></worksheet>')
        z.writestr("xl/worksheets/sheet2.xml",
                   f'<worksheet xmlns="{MAIN}"><sheetData>'
                   '<row r="8"><c r="B8" t="s"><v>0</v></c><c r="K8" t="s"><v>1</v></c></row>'
                   '<row r="9"><c r="B9" t="str"><f>A1&amp;"x"</f><v>P1x</v></c><c r="K9"><f>50+9</f><v>59</v></c>'
                   '<c r="L9" s="1"><v>46204</v></c><c r="M9" t="b"><v>1</v></c><c r="N9"/>'
                   '<c r="AJ9"><v>59.5</v></c></row></sheetData></worksheet>')
    return buf.getvalue()


def test_decode_every_cell_kind():
    cells = list(xlsx.decode_xlsx(_workbook()))
    assert cells == [
        (1, "Notes", 1, 1, "A1", "read me", None),
        (2, "Rate Card Q3, 2026", 8, 2, "B8", "Promo Group (PPG)", None),
        (2, "Rate Card Q3, 2026", 8, 11, "K8", "59 / 2F1", None),
        (2, "Rate Card Q3, 2026", 9, 2, "B9", "P1x", None),
        (2, "Rate Card Q3, 2026", 9, 11, "K9", "59", 59.0),
        (2, "Rate Card Q3, 2026", 9, 12, "L9", "2026-07-01 00:00:00", None),
        (2, "Rate Card Q3, 2026", 9, 13, "M9", "TRUE", None),
        (2, "Rate Card Q3, 2026", 9, 36, "AJ9", "59.5", 59.5),
    ]


def test_folder_scan_reports_unreadable_files(spark, tmp_path):
    (tmp_path / "FW rate card test.xlsx").write_bytes(_workbook())
    (tmp_path / "broken.xlsx").write_bytes(b"not a zip")
    (tmp_path / "binary.xlsb").write_bytes(b"binary")
    rows = xlsx.read_workbooks(spark, str(tmp_path)).collect()
    errors = {r.path.rsplit("/", 1)[-1]: r.error for r in rows if r.error}
    assert set(errors) == {"broken.xlsx", "binary.xlsb"}
    assert sum(1 for r in rows if not r.error) == 8
    table = xlsx.sheet_table(xlsx.read_workbooks(spark, str(tmp_path)), ["Promo Group (PPG)", "59 / 2F1"],
                             sheet_no=2, header_row=8).collect()
    assert [(r["Promo Group (PPG)"], r["59 / 2F1"]) for r in table] == [("P1x", "59")]


def test_damaged_workbooks_give_a_reason_and_no_rows(spark):
    whole = _workbook()
    buf = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(whole)) as old, zipfile.ZipFile(buf, "w") as new:
        for name in old.namelist():  # the second sheet breaks off, after a readable first one
            new.writestr(name, old.read(name)[:200 if name.endswith("sheet2.xml") else None])
    files = spark.createDataFrame([("a.xlsx", whole), ("b.xlsx", buf.getvalue()), ("c.xlsx", whole[:50]), ("d.xls", b"")],
                                  "path string, content binary")
    got = xlsx.workbook_cells(files).collect()
    assert len([r for r in got if r.path == "a.xlsx"]) == len(list(xlsx.decode_xlsx(whole)))
    assert sorted(r.path for r in got if r.error) == ["b.xlsx", "c.xlsx", "d.xls"]
    assert all(r.cell_text is None for r in got if r.path != "a.xlsx")


def test_repeated_header_names_are_kept_apart(spark):
    cells = [(1, 1, "Price"), (1, 2, "Group"), (1, 3, "Price"), (2, 1, "59"), (2, 2, "soap"), (2, 3, "61")]
    frame = spark.createDataFrame([("a.xlsx", 1, "s", r, c, "", text, None, None) for r, c, text in cells], xlsx.CELL_SCHEMA)
    assert [tuple(r)[2:] for r in xlsx.sheet_table(frame, ["Price", "Group", "Price.2"]).collect()] == [("59", "soap", "61")]


def _export(rows: str) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets>'
                   '<sheet name="Pivot" sheetId="1" r:id="rId1"/><sheet name="Raw Data" sheetId="2" r:id="rId2"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{PKG}"><Relationship Id="rId1" Target="worksheets/sheet1.xml"/>'
                   '<Relationship Id="rId2" Target="worksheets/sheet2.xml"/></Relationships>')
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{MAIN}"/>')
        z.writestr("xl/worksheets/sheet2.xml", f'<worksheet xmlns="{MAIN}"><sheetData>{rows}</sheetData></worksheet>')
    return buf.getvalue()


def _texts(row: int, *values: str) -> str:
    cells = "".join(f'<c r="{chr(65 + i)}{row}" t="inlineStr"><is><t>{v}</t></is></c>' for i, v in enumerate(values) if v)
    return f'<row r="{row}">{cells}</row>'


def test_rows_keep_every_column_of_the_named_sheet(spark, tmp_path):
    good = _export(_texts(1, "Customer", "GAP", "Own field", "Own field", " ") + _texts(2, " a ", "1", "", "x", "y")
                   + '<row r="7"><c r="C7"><v>35.6</v></c><c r="D7"><v>1e-5</v></c></row>')
    files = [("a.xlsx", good), ("cut.xlsx", good[:len(good) // 2]), ("notes.xlsx", _workbook()), ("old.xls", b"x"),
             ("torn.xlsx", _export(_texts(1, "Customer") + "<row"))]
    df = spark.createDataFrame(files, "path string, content binary")
    rows, unread = exports.land_export_rows(df, "raw data", str(tmp_path / "rows"))
    assert [(r.path, r.row_no, [tuple(f) for f in r.fields]) for r in rows.orderBy("row_no").collect()] == [
        ("a.xlsx", 2, [("Customer", " a "), ("Own field", None), ("Own field", "x")]),
        ("a.xlsx", 7, [("Customer", None), ("Own field", "35.6"), ("Own field", "0.00001")])]
    errors = {r.path: r.error for r in unread.collect()}
    assert set(errors) == {"cut.xlsx", "notes.xlsx", "old.xls", "torn.xlsx"} and "no sheet 'raw data'" in errors["notes.xlsx"]


def test_long_sheets_are_decoded_in_bounded_memory():
    content = _export("".join(_texts(n, "some text", str(n)) for n in range(1, 200_001)))
    book = xlsx.Workbook(content)
    tracemalloc.start()
    assert sum(1 for _ in book.cells("xl/worksheets/sheet2.xml")) == 400_000
    assert tracemalloc.get_traced_memory()[1] < 8_000_000
    tracemalloc.stop()


def test_plain_rows_read_like_parsed_ones():
    content = _export('<row r="1"><c r="A1" t="inlineStr"><is><t xml:space="preserve"> a &amp;&#13;&#x41; </t></is></c><c r="B1"/></row>'
                      '<row r="2"/><row r="3"><c r="AA3" s="0"><f>1&gt;0</f><v>1.5</v></c><c r="AB3"><f t="shared" si="0"/><v>2</v></c></row>'
                      '<row r="4"><c t="str" r="A4"><v>other order</v></c><c r="B4" t="inlineStr"><is><r><t>two </t></r><r><t>runs</t></r></is></c></row>'
                      '<row r="5"><c\nr="A5"><v>7</v></c></row>')
    book = xlsx.Workbook(content)
    part = "xl/worksheets/sheet2.xml"
    assert book.check(part)
    cells = list(book.cells(part, True))
    assert cells == list(book.cells(part))
    assert [c[2:4] for c in cells] == [("A1", " a &\rA "), ("AA3", "1.5"), ("AB3", "2"), ("A4", "other order"), ("B4", "two runs"), ("A5", "7")]
    assert not xlsx.Workbook(_export("<!-- </row> -->")).check(part)


def test_records_of_a_sheet_equal_those_made_from_its_cells(spark):
    sheet = _texts(1, "Price", "Group", "Price", "Other") + _texts(2, "59", "", "61", "") + _texts(3, "", "", "", "x") + _texts(4, "", "", "", "", "no name")
    buf = io.BytesIO(_export(sheet))
    files = spark.createDataFrame([("a.xlsx", buf.getvalue()), ("b.xlsx", b"no zip")], "path string, content binary")
    columns = ["Price", "Group", "Price.2", "Absent"]
    got = xlsx.sheet_records(files, columns, sheet_no=2)
    assert [r.header for r in got.filter("header is not null").collect()] == [["Price", "Group", "Price", "Other"]]
    assert [r.path for r in got.filter("error is not null").collect()] == ["b.xlsx"]
    rows = got.filter("header is null and error is null").drop("header", "error")
    want = xlsx.sheet_table(xlsx.workbook_cells(files), columns, sheet_no=2)
    assert sorted(map(tuple, rows.collect()), key=str) == sorted(map(tuple, want.collect()), key=str) != []
    assert "Exchange" not in rows._jdf.queryExecution().executedPlan().toString()


def test_noise_columns_are_left_out_of_landed_rows(spark, tmp_path):
    names = ["\u00a0RSP ccbt ", "Unnamed: 2", "__UNNAMED__3", "gap.", "Promo Mechanic", "\u2003"]
    df = spark.createDataFrame([("a.xlsx", _export(_texts(1, *names) + _texts(2, *"abcdef")))], "path string, content binary")
    rows, _ = exports.land_export_rows(df, "Raw Data", str(tmp_path / "rows"))
    assert [[tuple(f) for f in r.fields] for r in rows.collect()] == [[("gap.", "d")]]
    noise = spark.createDataFrame([(n,) for n in names], "n string").select(exports.is_noise(F.col("n"))).collect()
    assert [r[0] for r in noise] == [True, True, True, False, True, False]
