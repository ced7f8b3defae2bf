"""The export as text: cells, numbers and what does not fit.  All lines are made up."""

import csv
import os

from pyspark.sql import functions as F

from paystar.sources.schemas import EXPORT_COLUMNS
from paystar.sources.tables import read_table
from paystar.sources.text_export import cells_of, parse_lines, read_text_export

CELLS = ["T1", "2024-01-01", "10.50", "Axis", "Birla", " 7 ", "Pune", "", "Transfer", "Success", "10:00:00", "Mobile", "UPI ID", "Ann", "Food", "30", "Instant", "INR", "12", "-13"]


def line(**changes):
    return ",".join({**dict(zip(EXPORT_COLUMNS, CELLS)), **changes}.values())


def parsed(spark, *lines):
    rows = parse_lines(spark.createDataFrame([(i, "f.csv", text) for i, text in enumerate(lines)], "line_id long, source_file string, line string"))
    return {r.line_id: r for r in rows.collect()}


def test_cells_equal_a_csv_reader(spark):
    lines = ["", ",", "a", "a,b", ",a,", '"a,b",c', '"say ""hi""",', '"",x', ' a , b ', '"",""', '"' + "x" * 50_000 + '""y"', 'é,"😀,"']
    found = spark.createDataFrame([(t,) for t in lines], "line string").select(cells_of(F.col("line"))).collect()
    assert [r[0] for r in found] == [next(csv.reader([t]), [""]) or [""] for t in lines]


def test_values_are_typed_or_named(spark):
    rows = parsed(
        spark, ",".join(EXPORT_COLUMNS), line(), line(Amount="N/A", CustomerAge="34 yrs", CustomerAccountNumber="3.00000E+11"),
        line(RemainingBalance='"1,250.00"', Amount=" "), line(CustomerAge="99999999999", Amount="9" * 400, MerchantName=" Ann "), line() + ",x", "", line(Amount="1٣", City='"a ""b"""'),
    )
    assert 0 not in rows and len(rows) == 7
    good = rows[1]
    assert (good.Amount, good.RemainingBalance, good.Gender, good.CustomerAge, good.MerchantAccountNumber, good.failures) == (10.5, 7.0, None, 30, -13, [])
    assert [tuple(f) for f in rows[2].failures] == [("Amount", "N/A"), ("CustomerAge", "34 yrs"), ("CustomerAccountNumber", "3.00000E+11")]
    assert (rows[2].Amount, rows[2].CustomerAge, rows[2].CustomerAccountNumber) == (None, None, None)
    assert (rows[3].Amount, [tuple(f) for f in rows[3].failures]) == (None, [("RemainingBalance", "1,250.00")])
    assert ([f.column for f in rows[4].failures], rows[4].MerchantName) == (["Amount", "CustomerAge"], " Ann ")
    assert [[f.column for f in rows[i].failures] for i in (5, 6)] == [["line"], ["line"]] and rows[5].TransactionID is None
    assert ([f.column for f in rows[7].failures], rows[7].City) == (["Amount"], 'a "b"')


def test_a_delivery_keeps_every_line(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "sf0.001")
    rows = read_text_export(spark, folder, str(tmp_path / "failures"))
    lines = read_table(spark, folder, "export_lines")
    assert rows.count() + lines.where("line like 'TransactionID,%'").count() == lines.count()
    failed = spark.read.parquet(str(tmp_path / "failures"))
    assert failed.select("line_id").distinct().count() == rows.where("failed_columns is not null").count() > 0
