"""Values that differ only in case, accents or white space, and so split one city, bank or merchant in reports."""

from __future__ import annotations

import unicodedata
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from paystar.sources.schemas import EXPORT_COLUMNS, EXPORT_SCHEMA
from paystar.sources.tables import read_table

#: Text columns whose values people write; ids, dates and times are not among them.
COLUMNS = [c for c in EXPORT_COLUMNS if EXPORT_SCHEMA[c].dataType.typeName() == "string" and not c.startswith("Transaction") or c == "TransactionType"]


@F.pandas_udf(StringType())
def plain_spelling(values: pd.Series) -> pd.Series:
    """Lower case, without accents, and with single spaces."""

    def plain(value: str) -> str:
        letters = unicodedata.normalize("NFD", value.lower())
        return " ".join("".join(c for c in letters if not unicodedata.combining(c) and unicodedata.category(c)[0] != "M").split())

    return values.map(plain)


def spelling_variants_of(rows: DataFrame) -> DataFrame:
    """Every value that has a variant, its rows, and the variant with most rows; ties go to the smallest by code point.

    Values are counted first, so Python sees each one once, however many rows have it.
    """
    # column by column, so no row is multiplied and each count reads one column
    counts = [rows.groupBy(F.col(c).alias("value")).count().select(F.lit(c).alias("column_name"), "value", "count") for c in COLUMNS]
    keyed = reduce(DataFrame.union, counts).where("value is not null").withColumn("_key", plain_spelling("value")).where("_key != ''")
    alike = Window.partitionBy("column_name", "_key")
    best = F.min(F.struct((-F.col("count")).alias("n"), "value")).over(alike)
    return keyed.withColumns({"_n": F.count(F.lit(1)).over(alike), "_best": best}).where("_n > 1").select(
        "column_name", "value", "count", F.col("_best.value").alias("main_value")
    )


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    return spelling_variants_of(read_table(spark, folder, "payment_export"))
