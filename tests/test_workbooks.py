"""Workbook parsing on made-up .xlsx files built here with the standard library."""

import datetime as dt
import io
import zipfile

from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType, TimestampType

from paystar.sources.schemas import EXPORT_COLUMNS
from paystar.sources.workbooks import read_workbooks_of, unreadable_workbooks_of, workbooks_as_export

NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"


def _col(i):
    return chr(65 + i)


def make_xlsx(rows):
    """A minimal workbook: header row from EXPORT_COLUMNS, then the given cell dicts."""
    strings = list(EXPORT_COLUMNS)
    sheet = [f'<row r="1">' + "".join(f'<c r="{_col(i)}1" t="s"><v>{i}</v></c>' for i in range(len(EXPORT_COLUMNS))) + "</row>"]
    for n, cells in enumerate(rows, start=2):
        parts = []
        for name, (kind, value) in cells.items():
            ref = f"{_col(EXPORT_COLUMNS.index(name))}{n}"
            if kind == "s":
                strings.append(value)
                parts.append(f'<c r="{ref}" t="s"><v>{len(strings) - 1}</v></c>')
            elif kind == "inline":
                parts.append(f'<c r="{ref}" t="inlineStr"><is><t>{value}</t></is></c>')
            else:
                parts.append(f'<c r="{ref}"><v>{value}</v></c>')
        sheet.append(f'<row r="{n}">' + "".join(parts) + "</row>")
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{NS}" xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"><sheets><sheet name="S" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships"><Relationship Id="rId1" Type="worksheet" Target="worksheets/sheet1.xml"/></Relationships>')
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{NS}">' + "".join(f"<si><t>{s}</t></si>" for s in strings) + "</sst>")
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{NS}"><sheetData>' + "".join(sheet) + "</sheetData></worksheet>")
    return buf.getvalue()


FILES = StructType([
    StructField("path", StringType()), StructField("modificationTime", TimestampType()),
    StructField("length", LongType()), StructField("content", BinaryType()),
])


def test_cells_are_typed_and_kept(spark):
    # Made-up rows: a serial date with a fractional time, a text date with text time, and a sparse row.
    good = make_xlsx([
        {"TransactionID": ("s", "TXN1"), "TransactionDate": ("n", "45315"), "Amount": ("n", "12.5"),
         "TransactionTime": ("n", "0.5000058"), "City": ("inline", " Navapur "), "CustomerAge": ("n", "33"),
         "CustomerAccountNumber": ("n", "300050002326")},
        {"TransactionID": ("s", "TXN2"), "TransactionDate": ("s", "2024-02-29"), "TransactionTime": ("s", "9:05 AM")},
        {"TransactionID": ("s", "TXN3"), "TransactionDate": ("s", "29/02/2024")},
    ])
    when = dt.datetime(2024, 12, 30, 3, 0, 0)
    files = spark.createDataFrame(
        [("/in/a.xlsx", when, len(good), bytearray(good)), ("/in/broken.xlsx", when, 3, bytearray(b"not"))], FILES
    )
    got = {r["TransactionID"]: r for r in read_workbooks_of(files).collect()}
    assert got["TXN1"]["TransactionDate"] == dt.date(2024, 1, 24)
    assert got["TXN1"]["TransactionTime"] == "12:00:01"
    assert got["TXN1"]["City"] == " Navapur " and got["TXN1"]["Amount"] == 12.5
    assert got["TXN1"]["CustomerAccountNumber"] == 300050002326 and got["TXN1"]["row_number"] == 2
    assert got["TXN2"]["TransactionDate"] == dt.date(2024, 2, 29) and got["TXN2"]["TransactionTime"] == "9:05 AM"
    assert got["TXN2"]["Amount"] is None
    assert got["TXN3"]["TransactionDate"] is None
    assert [r["path"] for r in unreadable_workbooks_of(files).collect()] == ["/in/broken.xlsx"]
    export = {r["TransactionID"]: r for r in workbooks_as_export(files).collect()}
    assert export["TXN1"]["TransactionDate"] == "2024-01-24" and export["TXN1"]["ExportFile"] == "/in/a.xlsx"
    assert export["TXN1"]["ExportedAt"] == when


def test_reads_delivered_workbooks(spark, data_dir):
    from paystar.sources.tables import read_table

    files = read_table(spark, f"{data_dir}/sf0.01", "export_workbooks")
    rows = read_workbooks_of(files)
    assert rows.count() > 0
    assert rows.where("TransactionID IS NULL").count() == 0


def test_all_sources_rows_are_either_fact_or_quarantined(spark, data_dir):
    from paystar import jobs
    from paystar.plans.star import REASONS

    folder = f"{data_dir}/sf0.001"
    distinct_rows = jobs._all_sources(spark, folder).export.dropDuplicates().count()
    fact = jobs.build_fact_all_sources(spark, folder)
    quarantined = jobs.quarantine_rows_all_sources(spark, folder)
    assert fact.count() + quarantined.count() == distinct_rows
    assert {r["reason"] for r in quarantined.select("reason").distinct().collect()} <= set(REASONS)
    assert fact.select("transaction_id").distinct().count() == fact.count()
