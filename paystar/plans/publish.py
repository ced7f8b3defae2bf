"""Persisting the star as stored tables, and the incremental and dashboard jobs built on it.

Layout of a published star (under one folder):

* ``fact/`` partitioned by ``year_month`` (``yyyyMM``) so date filters prune
  folders, and range-partitioned then sorted by purpose and bank pair within
  each month, so Parquet row-group statistics skip data for bank and purpose
  lookups.  The bits of both bank ids are interleaved, so a look-up by the receiving bank
  skips about as much as one by the sending bank.  A busy month is spread over many files
  rather than one writer.
* ``dim_bank/`` and ``dim_date/``: small single-file tables.

Rewriting a star replaces it (overwrite), never duplicates it.
"""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from paystar.functions.dates import id_to_date
from paystar.operators.joins import checked_broadcast, null_safe_join
from paystar.plans import reports
from paystar.plans.incremental import BatchStore
from paystar.plans.quality import assert_publishable, quality_gate
from paystar.plans.star import Star, StoredStar, load_star
from paystar.session import run_folder
from paystar.sources.schemas import FACT_COLUMNS
from paystar.sources.tables import Inputs

#: Bits of a bank id that take part in the order; ids count up from 1.
BANK_BITS = 16


def interleaved(*keys: str, bits: int = BANK_BITS) -> Column:
    """One order for several small whole numbers: their bits in turn, highest first, NULL as 0.

    Rows that are near in this order are near in each key.
    """
    taken = [
        F.shiftleft(F.shiftright(F.coalesce(F.col(key), F.lit(0)).cast("long"), bit).bitwiseAND(F.lit(1)), bit * len(keys) + place)
        for bit in range(bits)
        for place, key in enumerate(reversed(keys))
    ]
    return reduce(Column.bitwiseOR, taken)


FACT_SORT = ("year_month", "purpose", "_bank_pair", "sent_bank_id", "received_bank_id", "transaction_id")


def with_year_month(fact: DataFrame) -> DataFrame:
    return fact.withColumn("year_month", (F.col("date_id") / 100).cast("int"))


def _write_fact(fact: DataFrame, path: str, max_records_per_file: int = 5_000_000) -> None:
    (
        with_year_month(fact)
        .withColumn("_bank_pair", interleaved("sent_bank_id", "received_bank_id"))
        .repartitionByRange(*FACT_SORT)
        .sortWithinPartitions(*FACT_SORT)
        .drop("_bank_pair")
        .write.mode("overwrite")
        .option("maxRecordsPerFile", max_records_per_file)
        .partitionBy("year_month")
        .parquet(os.path.join(path, "fact"))
    )


def store_fact(inputs: Inputs, target: str) -> DataFrame:
    """Write the fact of an export by month, and beside it the rows that are none; return the stored fact."""
    spark = inputs.export.sparkSession
    star = StoredStar(inputs)
    _write_fact(star.fact, target)
    star.quarantine.write.mode("overwrite").parquet(os.path.join(target, "quarantine"))
    return spark.read.parquet(os.path.join(target, "fact")).select(*FACT_COLUMNS)


def store_export_fact(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Store the typed, deduplicated transactions of a delivery by month, with its quarantined rows."""
    return store_fact(Inputs.load(spark, folder), target or run_folder(spark, "fact"))


def write_star(star: Star, path: str, max_records_per_file: int = 5_000_000) -> None:
    """Write the fact (by month, sorted for lookups) and both dimensions under ``path``."""
    _write_fact(star.fact, path, max_records_per_file)
    star.dim_bank.coalesce(1).write.mode("overwrite").parquet(os.path.join(path, "dim_bank"))
    star.dim_date.coalesce(1).write.mode("overwrite").parquet(os.path.join(path, "dim_date"))


def read_star(spark: SparkSession, path: str, register: bool = True) -> Star:
    """Read a published star; with ``register`` its tables are queryable in SQL by name."""
    fact = spark.read.parquet(os.path.join(path, "fact"))
    star = Star(
        fact=fact.select(*FACT_COLUMNS, F.col("year_month").cast("int")),
        dim_bank=spark.read.parquet(os.path.join(path, "dim_bank")),
        dim_date=spark.read.parquet(os.path.join(path, "dim_date")),
    )
    if register:
        star.fact.createOrReplaceTempView("fact")
        star.dim_bank.createOrReplaceTempView("dim_bank")
        star.dim_date.createOrReplaceTempView("dim_date")
    return star


def publish_star(
    spark: SparkSession, folder: str, target: str | None = None, must_pass: Sequence[str] = ()
) -> DataFrame:
    """Build the star of a delivery folder, store it and read the stored fact back.

    If one of the quality checks named in ``must_pass`` fails, nothing is published.
    """
    if must_pass:
        assert_publishable(quality_gate(spark, folder), must_pass)
    target = target or run_folder(spark, "published-star")
    write_star(StoredStar(Inputs.load(spark, folder)), target)
    return read_star(spark, target).fact


BANK_EXTRACT = (
    "transaction_id string, direction string, other_bank string, full_date date, txn_time string, "
    "amount decimal(18,2), currency string, status string, bank_name string"
)


def write_bank_extracts(star: Star, path: str) -> None:
    """Write one extract a bank: every transaction that it sent or received, in a folder of its own.

    A payment between two banks is in both extracts; one within a bank is in its extract once.  Spark splits a large bank over
    many files, each in order of the day, and writing again replaces all extracts.
    """
    banks = checked_broadcast(star.dim_bank)
    named = star.fact.join(banks.toDF("sent_bank_id", "_sent"), "sent_bank_id", "left").join(
        banks.toDF("received_bank_id", "_received"), "received_bank_id", "left"
    )

    def side(bank: str, direction: str, other: str) -> Column:
        return F.struct(F.col(bank).alias("bank_name"), F.lit(direction).alias("direction"), F.col(other).alias("other_bank"))

    sides = F.when(F.col("_sent") == F.col("_received"), F.array(side("_sent", "internal", "_sent"))).otherwise(
        F.array(side("_sent", "sent", "_received"), side("_received", "received", "_sent"))
    )
    rows = named.withColumn("full_date", id_to_date(F.col("date_id"))).select("*", F.inline(sides)).where("bank_name is not null")
    columns = [part.split()[0] for part in BANK_EXTRACT.split(", ")]
    spread = rows.select(*columns).hint("rebalance", "bank_name").sortWithinPartitions("bank_name", "full_date", "transaction_id")
    spread.write.mode("overwrite").partitionBy("bank_name").parquet(path)


def bank_extracts(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """One extract a bank, for reconciling with its own books; returns the rows of all."""
    target = target or run_folder(spark, "bank-extracts")
    write_bank_extracts(load_star(spark, folder), target)
    return spark.read.schema(BANK_EXTRACT).parquet(target).select("bank_name", *[p.split()[0] for p in BANK_EXTRACT.split(", ")[:-1]])


def append_period(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Add the export files that a store doesn't hold yet, each as a batch; return the stored fact."""
    inputs = Inputs.load(spark, folder)
    store = BatchStore(spark, store_root or run_folder(spark, "append-store"), inputs.bank_list, inputs.value_domains)
    store.load_files(inputs.export)
    return store.fact().select(
        "transaction_id",
        "date_id",
        "amount",
        "remaining_balance",
        "sent_bank_id",
        "received_bank_id",
        "status",
        "purpose",
        "currency",
        "amount_exceeds_balance",
    )


def dashboard_refresh(
    spark: SparkSession, folder: str, target: str | None = None, filters: Mapping[str, Sequence] | None = None
) -> DataFrame:
    """Rebuild the star and write all sixteen report tables; returns what was written.

    The star is built and stored once, and every report reads the stored one.  The result
    lists each report table with its folder and row count.  ``filters`` slices every report.
    """
    target = target or run_folder(spark, "dashboard")
    stored = run_folder(spark, "published-star")
    write_star(StoredStar(Inputs.load(spark, folder)), stored)
    star = read_star(spark, stored, register=False)
    written = []
    for name in reports.REPORTS:
        out = os.path.join(target, name)
        reports.report(star, name, filters).write.mode("overwrite").parquet(out)
        written.append((name, out))
    listing = spark.createDataFrame(written, "report string, path string")
    counts = [
        spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("report"), "rows")
        for name, path in written
    ]
    total = counts[0]
    for more in counts[1:]:
        total = total.unionByName(more)
    return listing.join(total, "report")


def write_reports_by(star: Star, column: str, path: str) -> None:
    """Write all sixteen report tables for every member of a column of the fact, each as if the member's rows were all.

    One run over the fact serves all members of a report.  Each table is partitioned by ``for_<column>``, so a page reads
    the folder of the member it shows, and a large member fills many files.
    """
    member = f"for_{column}"
    marked = Star(star.fact.withColumn(member, F.col(column)), star.dim_bank, star.dim_date)
    for name in reports.REPORTS:
        table = reports.report(marked, name, within=[member])
        if name == "quality_breach_table":
            order = (F.col(member), F.col("excess").desc(), F.col("transaction_id"))
            table = table.repartitionByRange(*order).sortWithinPartitions(*order)
        table.write.mode("overwrite").partitionBy(member).parquet(os.path.join(path, name))


def dashboard_by_city(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write every report table of every city; return the cards of each city.

    Spelling variants of a city are cities of their own, and payments without a city are one more.
    """
    target = target or run_folder(spark, "dashboard-by-city")
    stored = run_folder(spark, "published-star")
    write_star(StoredStar(Inputs.load(spark, folder)), stored)
    write_reports_by(read_star(spark, stored, register=False), "city", target)

    def cards(name: str) -> DataFrame:
        path = os.path.join(target, name)
        columns = [f for f in spark.read.parquet(path).schema if f.name != "for_city"]
        return spark.read.schema(StructType([*columns, StructField("for_city", StringType())])).parquet(path)

    return null_safe_join(cards("overview_kpis"), cards("quality_kpis"), ["for_city"]).select(
        F.col("for_city").alias("city"),
        "total_transaction_value",
        "total_transactions",
        "success_rate",
        "average_ticket_size",
        "total_failed_value",
        "exceeds_balance_count",
        "exceeds_balance_rate",
        "foreign_currency_share",
        "failure_rate",
    )
