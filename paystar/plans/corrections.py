"""What corrections change: per export file, and per month as it was known at the time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paystar.functions.text import clean_text
from paystar.plans.star import NEWEST_FIRST, RAW_COLUMNS, conform, domain_spellings, spelled
from paystar.sources.tables import Inputs

WIDE_MONEY = "decimal(28,2)"


def correction_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Per export file: its transactions, those superseded by a later file, and how far their amounts move."""
    version = F.struct(F.col("ExportedAt").alias("at"), F.col("Amount").try_cast(WIDE_MONEY).alias("amount"))
    in_file = (
        Inputs.load(spark, folder)
        .export.groupBy("ExportFile", clean_text("TransactionID").alias("id"))
        .agg(F.max(version).alias("own"))
    )
    judged = in_file.where("id is not null").withColumn("newest", F.max("own").over(Window.partitionBy("id")))
    superseded = F.col("newest.at") > F.col("own.at")
    change = F.when(superseded, F.col("newest.amount") - F.col("own.amount"))
    # rows without an id count for nothing, but their file is listed
    listed = in_file.where("id is null").withColumn("newest", F.lit(None).cast(in_file.schema["own"].dataType))

    def total(amount: Column) -> Column:
        return F.coalesce(F.sum(amount), F.lit(0)).cast(WIDE_MONEY)

    return judged.unionByName(listed).groupBy(F.col("ExportFile").alias("export_file")).agg(
        F.count("id").alias("transactions"),
        F.count_if(superseded).alias("superseded"),
        total(change).alias("net_change"),
        total(F.abs(change)).alias("absolute_change"),
    )


def _month(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day) - 1


def _year_month(month: str) -> Column:
    return (F.floor(F.col(month) / 12) * 100 + F.col(month) % 12 + 1).cast("int")


def restated_months(spark: SparkSession, folder: str) -> DataFrame:
    """Successful count and value of each month as known at the end of every month of exports.

    A version counts from the month that brought it until a month brings a newer one, so each version
    adds its amount once and takes it back once, and running totals give every report month.
    """
    inputs = Inputs.load(spark, folder)
    exported = _month(F.date_from_unix_date(F.floor(F.unix_seconds("ExportedAt") / 86400).cast("int")))
    newest_first = Window.partitionBy("_id").orderBy(*[F.col(c).desc_nulls_last() for c in NEWEST_FIRST])
    known = (
        inputs.export.withColumn("_id", clean_text("TransactionID"))
        .where("_id is not null")
        .withColumn("_from", exported)
        .withColumn("_until", F.lag("_from").over(newest_first))
        .where("_until is null or _until > _from")
        .select(*RAW_COLUMNS, "_from", "_until")
    )
    paid = spelled(conform(known), domain_spellings(inputs.value_domains)).where("_reason is null and status = 'Success'")
    change = F.inline(
        F.array(
            F.struct(F.col("_from").alias("report"), F.lit(1).alias("n"), F.col("amount").alias("v")),
            F.struct(F.col("_until").alias("report"), F.lit(-1).alias("n"), (-F.col("amount")).alias("v")),
        )
    )
    changes = (
        paid.select(_month(F.col("_date")).alias("value"), change)
        .where("report is not null")
        .groupBy("value", "report")
        .agg(F.sum("n").alias("n"), F.sum("v").alias("v"))
    )
    # From here on there is a row per pair of months.  Report months without a change get a row of 0.
    last = inputs.export.select(F.max(exported)).scalar()
    quiet = changes.groupBy("value").agg(F.min("report").alias("first")).select(
        "value", F.explode(F.sequence("first", last)).alias("report"), F.lit(0).cast("bigint").alias("n"), F.lit(0).cast(WIDE_MONEY).alias("v")
    )
    so_far = Window.partitionBy("value").orderBy("report")
    return (
        changes.unionByName(quiet)
        .groupBy("value", "report")
        .agg(F.sum("n").alias("n"), F.sum("v").alias("v"))
        .select("value", "report", F.sum("n").over(so_far).alias("txn_count"), F.sum("v").over(so_far).alias("total"))
        .where("txn_count > 0")
        .select(
            _year_month("report").alias("report_month"),
            _year_month("value").alias("value_month"),
            "txn_count",
            F.col("total").cast("double").alias("total_value"),
        )
    )
