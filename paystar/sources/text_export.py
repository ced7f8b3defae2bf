"""The payment export as comma-separated text: every cell is read as text, then converted, and what does not fit is named.

Nothing is dropped.  A value that its column's type cannot hold becomes NULL and is listed with its line, so a damaged
number is not taken for a missing one.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paystar.session import run_folder
from paystar.sources.schemas import EXPORT_COLUMNS, EXPORT_SCHEMA
from paystar.sources.tables import read_table

#: A cell behind its comma: quoted, with inner quotes doubled, or plain.
CELL = r',("(?:[^"]++|"")*+"(?=,|\z)|[^,]*+)'
#: What a number looks like in a column of each type.
NUMBERS = {"double": r"^-?[0-9]+(\.[0-9]+)?\z", "int": r"^-?[0-9]+\z", "bigint": r"^-?[0-9]+\z"}


def cells_of(line: Column) -> Column:
    """The cells of a line as an array of texts, without their outer quotes."""
    found = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(CELL), F.lit(1))
    quoted = F.lit(r'^"[\s\S]*"\z')
    return F.transform(
        found, lambda c: F.when(F.regexp_like(c, quoted) & (F.length(c) > 1), F.replace(F.substring(c, F.lit(2), F.length(c) - 2), F.lit('""'), F.lit('"'))).otherwise(c)
    )


def _converted(text: Column, kind: str) -> Column:
    number = F.trim(text)
    value = F.when(number.rlike(NUMBERS[kind]), number.try_cast(kind))
    return F.when(F.abs(value) < float("inf"), value) if kind == "double" else value


def parse_lines(lines: DataFrame) -> DataFrame:
    """One row for each line but headers, with the export's 20 typed columns.

    ``lines`` has ``line_id``, ``source_file`` and ``line``.  An empty cell is NULL.  ``failures`` lists column and text of each value
    that doesn't fit; a line with too few or too many cells has only NULLs and fails as ``line``.
    """
    whole = F.size("_cells") == len(EXPORT_COLUMNS)
    cut = lines.withColumn("_cells", cells_of(F.col("line"))).where(~F.col("_cells")[0].eqNullSafe(EXPORT_COLUMNS[0]))
    texts = cut.select("line_id", "source_file", "line", whole.alias("_whole"), *[F.when(whole, F.nullif(F.get("_cells", F.lit(i)), F.lit(""))).alias(c) for i, c in enumerate(EXPORT_COLUMNS)])
    kinds = {f.name: f.dataType.simpleString() for f in EXPORT_SCHEMA if f.dataType.simpleString() in NUMBERS}
    typed = {c: _converted(F.col(c), kind) for c, kind in kinds.items()}
    wrong = [F.when((F.trim(c) != "") & value.isNull(), F.struct(F.lit(c).alias("column"), F.col(c).alias("text"))) for c, value in typed.items()]
    misfit = F.array(F.struct(F.lit("line").alias("column"), F.col("line").alias("text")))
    failures = F.when(F.col("_whole"), F.array_compact(F.array(*wrong))).otherwise(misfit)
    return texts.select("line_id", "source_file", *[typed.get(c, F.col(c)).alias(c) for c in EXPORT_COLUMNS], failures.alias("failures"))


def read_text_export(spark: SparkSession, folder: str, failures: str | None = None) -> DataFrame:
    """Typed rows of the delivery's text export, with the names of the columns that failed.

    Each value that failed is written with its line, column and text to a table in ``failures``, by default a fresh folder.
    """
    rows = parse_lines(read_table(spark, folder, "export_lines"))
    listed = rows.select("line_id", "source_file", F.inline("failures"))
    listed.write.mode("overwrite").parquet(failures or os.path.join(run_folder(spark, "text-export"), "failures"))
    names = F.concat_ws(",", F.col("failures.column"))
    return rows.withColumn("failed_columns", F.nullif(names, F.lit(""))).drop("failures")
