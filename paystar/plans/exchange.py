"""The star as headered CSV files, for tools that read no Parquet, and back without loss.

An empty field is a missing value, and quotes inside a text are doubled.  The fact's texts hold no line
breaks, since cleaning turns them into spaces, so its files can be read in pieces.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystar.plans.star import Star, StoredStar
from paystar.session import run_folder
from paystar.sources.schemas import FACT_SCHEMA_DDL
from paystar.sources.tables import Inputs

CSV = {
    "header": True,
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
SCHEMAS = {
    "fact": FACT_SCHEMA_DDL,
    "dim_bank": "bank_id int, bank_name string",
    "dim_date": "date_id int, full_date string, year int, quarter int, month int, month_name string, day int, "
    "day_name string, is_weekend int",
}


def write_star_csv(star: Star, target: str) -> None:
    """Write the fact, the banks and the calendar as CSV under ``target``, in place of earlier ones."""
    days = star.dim_date.withColumn("full_date", F.date_format("full_date", "yyyy-MM-dd 00:00:00"))
    for name, table in {"fact": star.fact, "dim_bank": star.dim_bank, "dim_date": days}.items():
        table.write.mode("overwrite").options(**CSV).csv(os.path.join(target, name))


def _read(spark: SparkSession, folder: str, name: str, misfits: bool = False) -> DataFrame:
    # every column is parsed, whichever a query uses, so that the same lines fit each time
    reader = spark.read.options(**CSV, columnPruning=False, multiLine=name == "dim_bank")
    if misfits:
        reader = reader.option("columnNameOfCorruptRecord", "misfit").schema(f"{SCHEMAS[name]}, misfit string")
        return reader.csv(os.path.join(folder, name))
    key = SCHEMAS[name].split()[0]  # asking for a column keeps a plain count from counting unparsed lines
    fitting = reader.option("mode", "DROPMALFORMED").schema(SCHEMAS[name]).csv(os.path.join(folder, name))
    return fitting.where(F.col(key).isNotNull())


def read_star_csv(spark: SparkSession, folder: str) -> Star:
    """The star from CSV files under their declared types, without the lines that :func:`misfits` lists."""
    fact, banks, days = (_read(spark, folder, name) for name in SCHEMAS)
    return Star(fact, banks, days.withColumn("full_date", F.to_date(F.substring("full_date", 1, 10))))


def misfits(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the CSV files that do not fit the declared types, with their table and its first column."""
    fact, banks, days = (_read(spark, folder, name, misfits=True) for name in SCHEMAS)
    return (
        fact.select(F.lit("fact").alias("table_name"), F.col("transaction_id").alias("id"), "misfit")
        .unionByName(banks.select(F.lit("dim_bank").alias("table_name"), F.col("bank_id").cast("string").alias("id"), "misfit"))
        .unionByName(days.select(F.lit("dim_date").alias("table_name"), F.col("date_id").cast("string").alias("id"), "misfit"))
        .where("misfit is not null")
    )


def exchange_star_csv(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the star of a delivery as CSV, with a table of lines that don't fit; return the fact as loaded."""
    target = target or run_folder(spark, "star-csv")
    write_star_csv(StoredStar(Inputs.load(spark, folder)), target)
    misfits(spark, target).write.mode("overwrite").parquet(os.path.join(target, "misfits"))
    return read_star_csv(spark, target).fact
