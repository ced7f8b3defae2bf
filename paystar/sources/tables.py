"""Loading the input tables of one delivery folder."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from paystar.sources.schemas import (
    BANK_LIST_SCHEMA,
    CALENDAR_DAYS_SCHEMA,
    CUSTOMER_SEGMENTS_SCHEMA,
    EXPORT_LINES_SCHEMA,
    EXPORT_SCHEMA,
    VALUE_DOMAINS_SCHEMA,
    WORKBOOK_FILE_SCHEMA,
)

_SCHEMAS = {
    "payment_export": EXPORT_SCHEMA,
    "bank_list": BANK_LIST_SCHEMA,
    "calendar_days": CALENDAR_DAYS_SCHEMA,
    "value_domains": VALUE_DOMAINS_SCHEMA,
    "export_workbooks": WORKBOOK_FILE_SCHEMA,
    "export_lines": EXPORT_LINES_SCHEMA,
    "customer_segments": CUSTOMER_SEGMENTS_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table of a delivery folder under its declared schema."""
    reader = spark.read
    if name in _SCHEMAS:
        reader = reader.schema(_SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


@dataclass(frozen=True)
class Inputs:
    """The raw inputs of one build: the export and the published lookups."""

    export: DataFrame
    bank_list: DataFrame
    value_domains: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Inputs":
        return cls(
            export=read_table(spark, folder, "payment_export"),
            bank_list=read_table(spark, folder, "bank_list"),
            value_domains=read_table(spark, folder, "value_domains"),
        )
