"""Workbook files are read as they are stored. All files are made up for the test."""

import io
import zipfile

from pyspark.sql import functions as F

from runway.jobs import archive
from runway.sources.sheets import ENTITIES, SHEET_COLUMNS
from runway.sources.workbooks import Workbook, date_text, plain_number, read_workbooks

MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
STYLES = (f'<styleSheet {MAIN}><numFmts count="2"><numFmt numFmtId="164" formatCode="yyyy\\-mm\\-dd"/>'
          '<numFmt numFmtId="165" formatCode="0.00&quot; days&quot;"/></numFmts>'
          '<cellXfs><xf numFmtId="0"/><xf numFmtId="164"/><xf numFmtId="14"/><xf numFmtId="165"/></cellXfs></styleSheet>')


def inline(ref, text):
    return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{text}</t></is></c>'


def header(entity, names=None):
    cells = "".join(inline(f"{chr(65 + i)}1", n) for i, n in enumerate(names or SHEET_COLUMNS[entity]))
    return f'<row r="1">{cells}</row>'


def workbook(sheets=None, rows=None, names=None):
    """An .xlsx file; ``rows`` holds the XML of an entity's rows after its header."""
    sheets = sheets or {e: e for e in ENTITIES}
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        entries = "".join(f'<sheet name="{n}" sheetId="{i}" r:id="r{i}"/>' for i, n in enumerate(sheets.values()))
        z.writestr("xl/workbook.xml", f'<workbook {MAIN} xmlns:r="urn:r/officeDocument"><sheets>{entries}</sheets></workbook>')
        links = "".join(f'<Relationship Id="r{i}" Target="worksheets/s{i}.xml"/>' for i in range(len(sheets)))
        z.writestr("xl/_rels/workbook.xml.rels", f"<Relationships>{links}</Relationships>")
        z.writestr("xl/styles.xml", STYLES)
        z.writestr("xl/sharedStrings.xml", f"<sst {MAIN}><si><t>one</t></si><si><r><t>two </t></r><r><t>runs</t></r><rPh><t>aid</t></rPh></si></sst>")
        for i, entity in enumerate(sheets):
            head = header(entity, (names or {}).get(entity)) if entity in SHEET_COLUMNS else ""
            z.writestr(f"xl/worksheets/s{i}.xml", f"<worksheet {MAIN}><sheetData>{head}{(rows or {}).get(entity, '')}</sheetData></worksheet>")
    return out.getvalue()


def test_numbers_and_dates():
    assert [plain_number(x) for x in ("34", "34.0", "0.50", "1E-3", "123456789012", "2089.9700000000003", "-0", "1e20")] == [
        "34", "34", "0.5", "0.001", "123456789012", "2089.9700000000003", "0", "1" + "0" * 20]
    assert date_text("45292.999999") == "2024-01-02 00:00:00"
    assert date_text("45292.5") == "2024-01-01 12:00:00"
    assert date_text("61") == "1900-03-01 00:00:00" and date_text("59") == "1900-02-28 00:00:00"


def test_cells_gaps_and_order():
    names = {"payments": [" Payment_Method ", "other", "AMOUNT", "booking_id", "payment_id", "amount"]}
    row = ('<row r="2"><c r="A2" t="s"><v>1</v></c><c r="C2" s="1"><v>45292.25</v></c>' + inline("D2", " a_x000A_b ") + '<c r="E2"><f>C2*2</f><v>5</v></c></row>'
           '<row r="5"><c r="C5" s="3"><v>1.50</v></c><c r="D5" t="b"><v>1</v></c><c r="E5" t="e"><v>#N/A</v></c></row><row r="7"/>')
    book = Workbook(workbook({"flights": " FLIGHTS ", "bookings": "Bookings", "x": "notes", "passengers": "passengers", "payments": "Payments"}, {"payments": row}, names))
    nothing = [None] * 4
    assert list(book.data_rows("payments")) == [
        (2, ["=C2*2", " a\nb ", "2024-01-01 06:00:00", "two runs"]), (3, nothing), (4, nothing), (5, ["#N/A", "TRUE", "1.5", None]), (6, nothing), (7, nothing)]
    assert list(book.data_rows("flights")) == []


def test_refused_files_stop_nothing(spark):
    good = workbook(rows={"flights": f'<row r="2">{inline("A2", "ZR1")}</row>'})
    broken = workbook(rows={"payments": '<row r="2"><c r="A2" t="s"><v>99</v></c></row>'})
    files = [("a/good.xlsx", good), ("a/~$good.xlsx", good), ("a/cut.xlsx", good[:900]), ("a/empty.xlsx", b""), ("a/broken.xlsx", broken),
             ("a/no_sheet.xlsx", workbook({e: e for e in ENTITIES[:3]})), ("a/no_column.xlsx", workbook(names={"bookings": SHEET_COLUMNS["bookings"][1:]}))]
    rows = read_workbooks(spark.createDataFrame(files, "source_file string, content binary")).collect()
    assert [tuple(r) for r in rows if r["refused"] is None] == [("flights", "a/good.xlsx", 2, ["ZR1"] + [None] * 6, None)]
    reasons = {r["source_file"]: r["refused"] for r in rows if r["refused"]}
    assert set(reasons) == {name for name, _ in files[1:]}
    assert reasons["a/no_sheet.xlsx"] == "no sheet payments" and reasons["a/no_column.xlsx"] == "sheet bookings has no column booking_id"
    assert reasons["a/~$good.xlsx"] == "editor lock file" and reasons["a/broken.xlsx"].startswith("not a readable workbook")
    assert read_workbooks(spark.createDataFrame([], "source_file string, content binary")).count() == 0


def test_archive_refresh_accounts_for_every_row(spark, data_dir, scratch):
    base = f"{data_dir}/sf0.001"
    files = archive.archive_refresh(spark, base, scratch).collect()
    rows = archive.workbook_scan(spark, base, scratch)
    assert len(files) == spark.read.parquet(f"{base}/workbook_archive.parquet").count()
    assert all(r["landed_rows"] == r["clean_rows"] + r["quarantined_rows"] for r in files)
    landed = {r["source_file"]: r["n"] for r in rows.groupBy("source_file").agg(F.count("*").alias("n")).collect()}
    assert {r["source_file"]: r["landed_rows"] for r in files if r["status"] == "loaded"} == landed
    assert all(r["landed_rows"] == 0 and r["revenue"] == 0 for r in files if r["status"] == "refused")
