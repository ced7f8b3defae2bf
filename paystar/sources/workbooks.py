"""Reading export workbooks (.xlsx) in parallel, one Spark task per group of files.

Input is a binary file listing (``path``, ``modificationTime``, ``length``,
``content``), as produced by ``spark.read.format("binaryFile")``.  Each workbook
is parsed inside an Arrow-batched task with the standard library's ``zipfile`` and
``xml.etree``: an .xlsx file is a zip archive of XML parts, and only the first
sheet, the shared strings and the cell values are needed.  Parsing stays a small
per-file helper run through ``mapInArrow``; Spark spreads the files over tasks and everything downstream
is ordinary DataFrame work.

Cell rules: row 1 is the header; later rows with any cell give one output row.
Text cells (shared or inline strings) are kept exactly; a missing cell is NULL.
``TransactionDate`` numbers are serial days counted from 1899-12-30 and
``yyyy-MM-dd`` text is parsed; ``TransactionTime`` numbers are fractions of a day
written ``HH:mm:ss`` after rounding to the nearest second.  Files that cannot be
opened are reported, not dropped silently.
"""

from __future__ import annotations

import datetime as dt
import io
import posixpath
import re
import sys
import zipfile
from collections.abc import Iterator
from decimal import Decimal, InvalidOperation
from xml.etree import ElementTree as ET

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from paystar.sources.schemas import EXPORT_COLUMNS, WORKBOOK_ROW_SCHEMA

_NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL_NS = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_EXCEL_EPOCH = dt.date(1899, 12, 30)
_ISO_DAY = re.compile(r"^\d{4}-\d{2}-\d{2}$")
_CELL_REF = re.compile(r"^([A-Z]+)(\d+)$")

_DOUBLE_COLUMNS = {"Amount", "RemainingBalance"}
_INT_COLUMNS = {"CustomerAge", "CustomerAccountNumber", "MerchantAccountNumber"}

PARSED_SCHEMA = StructType(list(WORKBOOK_ROW_SCHEMA.fields) + [StructField("error", StringType(), True)])


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text_of(node) -> str:
    """All text runs of a string item (plain or rich text), concatenated."""
    return "".join(t.text or "" for t in node.iter(f"{_NS}t"))


def _first_sheet_path(archive: zipfile.ZipFile) -> str:
    workbook = ET.fromstring(archive.read("xl/workbook.xml"))
    sheet = workbook.find(f"{_NS}sheets/{_NS}sheet")
    rid = sheet.get(f"{_REL_NS}id") if sheet is not None else None
    try:
        rels = ET.fromstring(archive.read("xl/_rels/workbook.xml.rels"))
        for rel in rels.iter(f"{_PKG_REL_NS}Relationship"):
            if rel.get("Id") == rid:
                target = rel.get("Target")
                if target.startswith("/"):
                    return target.lstrip("/")
                return posixpath.normpath(posixpath.join("xl", target))
    except KeyError:
        pass
    return "xl/worksheets/sheet1.xml"


def _shared_strings(archive: zipfile.ZipFile) -> list[str]:
    try:
        root = ET.fromstring(archive.read("xl/sharedStrings.xml"))
    except KeyError:
        return []
    return [_text_of(si) for si in root.iter(f"{_NS}si")]


def _cells(archive: zipfile.ZipFile) -> Iterator[tuple[int, dict[int, tuple[str, str]]]]:
    """Yield (row number, {column index: (kind, raw value)}) for every row with a cell.

    ``kind`` is ``"text"`` for shared, inline and formula strings and ``"number"``
    otherwise.
    """
    strings = _shared_strings(archive)
    with archive.open(_first_sheet_path(archive)) as sheet:
        next_row = 0
        for _, elem in ET.iterparse(sheet, events=("end",)):
            if elem.tag != f"{_NS}row":
                continue
            number = int(elem.get("r") or next_row + 1)
            next_row = number
            cells: dict[int, tuple[str, str]] = {}
            position = -1
            for c in elem.iter(f"{_NS}c"):
                ref = _CELL_REF.match(c.get("r") or "")
                position = _column_index(ref.group(1)) if ref else position + 1
                kind = c.get("t")
                if kind == "inlineStr":
                    is_node = c.find(f"{_NS}is")
                    if is_node is not None:
                        cells[position] = ("text", _text_of(is_node))
                    continue
                v = c.find(f"{_NS}v")
                if v is None or v.text is None:
                    continue
                if kind == "s":
                    cells[position] = ("text", strings[int(v.text)])
                elif kind in ("str", "e"):
                    cells[position] = ("text", v.text)
                else:
                    cells[position] = ("number", v.text)
            elem.clear()
            if cells:
                yield number, cells


def _as_date(kind: str, raw: str):
    if kind == "number":
        try:
            return _EXCEL_EPOCH + dt.timedelta(days=int(Decimal(raw).to_integral_value(rounding="ROUND_FLOOR")))
        except (InvalidOperation, OverflowError, ValueError):
            return None
    if _ISO_DAY.match(raw):
        try:
            return dt.date.fromisoformat(raw)
        except ValueError:
            return None
    return None


def _as_time(kind: str, raw: str):
    if kind != "number":
        return raw
    try:
        seconds = int((Decimal(raw) * 86400).to_integral_value(rounding="ROUND_HALF_UP")) % 86400
    except (InvalidOperation, ValueError):
        return None
    return f"{seconds // 3600:02d}:{seconds % 3600 // 60:02d}:{seconds % 60:02d}"


def _as_double(kind: str, raw: str):
    try:
        return float(raw)
    except ValueError:
        return None


def _as_int(kind: str, raw: str):
    try:
        return int(Decimal(raw))
    except (InvalidOperation, ValueError):
        return None


def _convert(column: str, kind: str, raw: str):
    if column == "TransactionDate":
        return _as_date(kind, raw)
    if column == "TransactionTime":
        return _as_time(kind, raw)
    if column in _DOUBLE_COLUMNS:
        return _as_double(kind, raw)
    if column in _INT_COLUMNS:
        return _as_int(kind, raw)
    return raw


def parse_workbook(path: str, content: bytes) -> list[dict]:
    """Rows of one workbook as dicts of the workbook row schema (without ``error``)."""
    archive = zipfile.ZipFile(io.BytesIO(content))
    header: dict[int, str] = {}
    out = []
    for number, cells in _cells(archive):
        if not header:
            header = {i: v for i, (_, v) in cells.items() if v in EXPORT_COLUMNS}
            continue
        row = {c: None for c in EXPORT_COLUMNS}
        for i, (kind, raw) in cells.items():
            column = header.get(i)
            if column is not None:
                row[column] = _convert(column, kind, raw)
        row["source_path"] = path
        row["row_number"] = number
        out.append(row)
    return out


def _arrow_schema():
    import pyarrow as pa

    kinds = {"TransactionDate": pa.date32(), "Amount": pa.float64(), "RemainingBalance": pa.float64(),
             "CustomerAge": pa.int32(), "CustomerAccountNumber": pa.int64(), "MerchantAccountNumber": pa.int64()}
    fields = [pa.field("source_path", pa.string()), pa.field("row_number", pa.int32())]
    fields += [pa.field(c, kinds.get(c, pa.string())) for c in EXPORT_COLUMNS]
    fields.append(pa.field("error", pa.string()))
    return pa.schema(fields)


# Bits of the whole-number columns, sign included.
_WHOLE_NUMBERS = {"CustomerAge": 32, "CustomerAccountNumber": 64, "MerchantAccountNumber": 64}


def _fitting(row: dict) -> dict:
    """The row without whole numbers that are out of their column's range."""
    return {
        c: None if c in _WHOLE_NUMBERS and v is not None and not -(1 << _WHOLE_NUMBERS[c] - 1) <= v < 1 << _WHOLE_NUMBERS[c] - 1 else v
        for c, v in row.items()
    }


def _parse_batches(batches):
    """Arrow batches of (path, content) in, Arrow batches of parsed rows out."""
    import pyarrow as pa

    schema = _arrow_schema()
    for batch in batches:
        paths = batch.column("path").to_pylist()
        contents = batch.column("content").to_pylist()
        for path, content in zip(paths, contents):
            try:
                parsed = pa.RecordBatch.from_pylist([*map(_fitting, parse_workbook(path, content))], schema=schema)
            except Exception as exc:  # a corrupt file is reported, never fatal
                error = {"source_path": path, "row_number": 0, "error": f"{type(exc).__name__}: {exc}"}
                parsed = pa.RecordBatch.from_pylist([error], schema=schema)
            if len(parsed):
                yield parsed


def parse_workbooks(files: DataFrame) -> DataFrame:
    """Parse every workbook of a binary file listing; unreadable files carry ``error``."""
    # The parser travels with the task, so workers need no copy of this package.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark = files.sparkSession
    spread = files.select("path", "content").repartition(
        spark.sparkContext.defaultParallelism, F.xxhash64("path")
    )
    return spread.mapInArrow(_parse_batches, PARSED_SCHEMA)


def read_workbooks_of(files: DataFrame) -> DataFrame:
    """Typed export rows of every readable workbook, with ``source_path`` and ``row_number``."""
    return parse_workbooks(files).where(F.col("error").isNull()).drop("error")


def unreadable_workbooks_of(files: DataFrame) -> DataFrame:
    """Files of the listing that could not be opened as workbooks, with the reason."""
    return (
        parse_workbooks(files)
        .where(F.col("error").isNotNull())
        .select(F.col("source_path").alias("path"), "error")
    )


def list_workbook_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Binary listing of workbook files matching a path pattern."""
    return spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(pattern)


def workbooks_as_export(files: DataFrame) -> DataFrame:
    """Workbook rows in the export's own schema, ready to be merged with the flat export.

    The file's path becomes ``ExportFile`` and its modification time
    ``ExportedAt``; a parsed day is written ``yyyy-MM-dd`` (an unreadable one
    stays NULL and is later rejected as a bad date).
    """
    from paystar.sources.schemas import EXPORT_SCHEMA

    rows = read_workbooks_of(files).join(
        files.select(F.col("path").alias("source_path"), "modificationTime"), "source_path"
    )
    cols = []
    for field in EXPORT_SCHEMA.fields:
        if field.name == "TransactionDate":
            cols.append(F.date_format("TransactionDate", "yyyy-MM-dd").alias("TransactionDate"))
        elif field.name == "ExportFile":
            cols.append(F.col("source_path").alias("ExportFile"))
        elif field.name == "ExportedAt":
            cols.append(F.col("modificationTime").alias("ExportedAt"))
        else:
            cols.append(F.col(field.name).cast(field.dataType))
    return rows.select(*cols)
