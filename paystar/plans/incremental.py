"""An incremental store for the export: batches in, the current star out.

A batch is an export file or a stream's micro-batch.  Its typed rows fill one partition of the table ``rows``, written
with Spark's dynamic partition overwrite, so loading a batch again replaces it and touches no other.  A
batch counts once it is listed in the small table ``batches``, which is written last; what a stopped load has
left behind is not read, and replaced by the next run.  So a load costs what it brings, however much is stored.

Which version of a transaction is the newest is worked out on reading.  So the result does not depend on how rows
arrive, late rows land in their own day, and loading a row twice changes nothing.

Bank ids, once given, never change.  After each batch, banks of the transactions then current that
have no id yet are numbered after the largest one, in order of their identity.  The calendar grows to
whole years.  Loads must take turns: two at the same time could give one bank id twice.
"""

from __future__ import annotations

import os
from hashlib import sha256
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paystar.functions.text import identity_key
from paystar.operators.joins import checked_broadcast, rows_with_ids
from paystar.plans.star import RAW_COLUMNS, Star, attach_bank_ids, build_calendar_for, by_id, conform, domain_spellings, spelled
from paystar.session import ensure_checkpoint_dir
from paystar.sources import fs
from paystar.sources.schemas import EXPORT_SCHEMA, FACT_COLUMNS

# Rows that name no export file form batches of their own, whose names begin like this.
NO_FILE = "(no file)"
BATCHES = "batch string, load long, started timestamp, first_day int, last_day int"


def _version() -> Column:
    """Orders the stored versions of a transaction, the newest last; ``_tie`` settles ties alike each time."""
    return F.struct("_exported_at", "date_id", "amount", "status", "_tie")


class BatchStore:
    """Every delivered version of every transaction, in the batches that brought them."""

    def __init__(self, spark: SparkSession, root: str, bank_list: DataFrame, value_domains: DataFrame):
        self.spark, self.root, self.bank_list = spark, root, bank_list
        self.spellings = domain_spellings(value_domains)

    # -------------------------------------------------------------- reading

    def _table(self, name: str, schema: str) -> DataFrame:
        path = os.path.join(self.root, name)
        return self.spark.read.schema(schema).parquet(path) if fs.exists(self.spark, path) else self.spark.createDataFrame([], schema)

    def _typed(self, rows: DataFrame) -> DataFrame:
        reason = F.when(F.col("transaction_id").isNull(), "missing_id").otherwise(F.col("_reason"))
        tie = F.xxhash64(*RAW_COLUMNS)  # also tells apart rows that cleaning makes equal
        return conform(rows.withColumn("_tie", tie)).drop("_date").withColumn("_reason", reason)

    def _written(self) -> DataFrame:
        """All rows, also those of batches that don't count yet."""
        columns = self._typed(self.spark.createDataFrame([], EXPORT_SCHEMA)).dtypes
        return spelled(self._table("rows", ", ".join(f"{name} {kind}" for name, kind in columns) + ", batch string"), self.spellings)

    def batches(self) -> DataFrame:
        """The batches that count: the load that brought each, its earliest export time, and its first and last day."""
        return self._table("batches", BATCHES).dropDuplicates(["batch"])

    def rows(self) -> DataFrame:
        """Typed rows of all batches that count."""
        return self._written().join(checked_broadcast(self.batches().select("batch")), "batch", "left_semi")

    def banks(self) -> DataFrame:
        """Bank keys given so far (``bank_id``, ``bank_name``, ``_key``)."""
        listed = self.bank_list.select(F.col("bank_id").cast("int").alias("bank_id"), "bank_name", identity_key("bank_name").alias("_key"))
        return listed.unionByName(self._table("banks", "bank_id int, bank_name string, _key string"))

    def payments(self) -> DataFrame:
        """The newest version of each transaction id, if it is valid, with its banks by name."""
        newest = Window.partitionBy(*by_id("transaction_id")).orderBy(F.col("_version").desc())
        return (
            self.rows()
            .where(F.col("transaction_id").isNotNull())
            .drop("batch", "_export_file")
            .withColumn("_version", _version())
            .withColumn("_place", F.row_number().over(newest))
            .where((F.col("_place") == 1) & F.col("_reason").isNull())
        )

    def fact(self) -> DataFrame:
        """The current transaction fact: valid newest versions with their bank ids."""
        return attach_bank_ids(self.payments(), self.banks()).select(*FACT_COLUMNS)

    def star(self) -> Star:
        """The current fact with its banks and calendar."""
        days = self.batches().select(F.explode(F.array("first_day", "last_day")).alias("date_id"))
        return Star(self.fact(), self.banks().select("bank_id", "bank_name"), build_calendar_for(days))

    def daily_totals(self) -> DataFrame:
        """Successful count and unrounded value per transaction day of the current fact."""
        paid = self.payments().where(F.col("status") == "Success")
        return paid.groupBy("date_id").agg(
            F.count(F.lit(1)).alias("txn_count"), F.sum("amount").cast("double").alias("total_value")
        )

    def quarantined(self) -> DataFrame:
        """Every distinct row that is no current transaction, with the first reason."""
        rows = self.rows().drop("batch").dropDuplicates().withColumn("_version", _version())
        newest = Window.partitionBy(*by_id("transaction_id")).orderBy(F.col("_version").desc())
        known = rows.where(F.col("transaction_id").isNotNull()).withColumn("_place", F.row_number().over(newest))
        judged = known.withColumn("_reason", F.when(F.col("_place") > 1, "superseded").otherwise(F.col("_reason")))
        unknown = rows.where(F.col("transaction_id").isNull())
        return judged.drop("_place").unionByName(unknown).where(F.col("_reason").isNotNull()).select(
            "transaction_id",
            F.col("_export_file").alias("export_file"),
            F.col("_exported_at").alias("exported_at"),
            F.col("_reason").alias("reason"),
        )

    # -------------------------------------------------------------- loading

    def load_files(self, export: DataFrame) -> bool:
        """Load the export files that are not stored yet, each as its own batch; False if there is nothing new.

        Rows that name no file are new if no equal row without a file is stored.
        """
        file = F.nullif("ExportFile", F.lit(""))
        known = checked_broadcast(self.batches().select(F.col("batch").alias("_batch")))
        named = export.withColumn("_batch", file).where(F.col("_batch").isNotNull()).join(known, "_batch", "left_anti")
        stored = self.rows().where(F.col("batch").startswith(NO_FILE)).select("_tie")
        nameless = export.where(file.isNull()).withColumn("_tie", F.xxhash64(*RAW_COLUMNS)).join(stored, "_tie", "left_anti").drop("_tie")
        new = named.unionByName(nameless.withColumn("_batch", F.lit(f"{NO_FILE} {uuid4().hex}")))
        # rebalancing keeps a small batch in one file and splits one that is much larger than the others
        names = [r[0] for r in new.select("_batch").distinct().collect()]  # one for each delivered file
        return bool(names) and self._append(new.hint("rebalance", "_batch"), names)

    def load_epoch(self, rows: DataFrame, stream: str, epoch: int) -> bool:
        """Load a stream's micro-batch; False if it was loaded before."""
        batch = f"stream {sha256(stream.encode()).hexdigest()[:16]} epoch {epoch}"
        if rows.isEmpty() or not self.batches().where(F.col("batch") == batch).isEmpty():
            return False
        return self._append(rows.withColumn("_batch", F.lit(batch)), [batch])

    def _append(self, rows: DataFrame, names: list[str]) -> bool:
        """Write rows as the batches that ``_batch`` names, then their banks, then list the batches."""
        typed = self._typed(rows).withColumnRenamed("_batch", "batch")
        typed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(os.path.join(self.root, "rows"))
        added = self._written().where(F.col("batch").isin(names))
        load = (self.batches().agg(F.max("load")).first()[0] or 0) + 1
        valid_day = F.when(F.col("_reason").isNull(), F.col("date_id"))
        listed = added.groupBy("batch").agg(
            F.lit(load).cast("long").alias("load"), F.min("_exported_at").alias("started"), F.min(valid_day).alias("first_day"), F.max(valid_day).alias("last_day")
        )
        ensure_checkpoint_dir(self.spark)
        listed = listed.checkpoint()
        self._number_banks(added, listed)
        listed.coalesce(1).write.mode("append").parquet(os.path.join(self.root, "batches"))
        return True

    def _number_banks(self, added: DataFrame, listed: DataFrame) -> None:
        """Number the banks first seen in the added rows; ``listed`` describes their batches."""
        known = self.banks()

        def unnamed(rows: DataFrame) -> DataFrame:
            names = rows.where(F.col("_reason").isNull()).withColumn("_name", F.explode(F.array("_sent_name", "_received_name")))
            return names.withColumn("_key", F.lower("_name")).join(
                checked_broadcast(known.select("_key")), "_key", "left_anti"
            ).where(F.col("_key").isNotNull())

        new = unnamed(added)
        if new.isEmpty():
            return
        # Only versions that were current when their batch ended count, so earlier ones are looked up.
        arrival = F.struct("load", "started", "batch")
        stored = self.rows().select(added.columns).unionByName(added)
        history = (
            rows_with_ids(stored, F.col("transaction_id"), new.select("transaction_id"))
            .join(checked_broadcast(self.batches().unionByName(listed)), "batch")
            .select("*", arrival.alias("_arrival"), _version().alias("_version"))
        )
        so_far = Window.partitionBy("transaction_id").orderBy("_arrival")
        current = history.withColumn("_newest", F.max("_version").over(so_far)).where(F.col("_version") == F.col("_newest"))
        spellings = unnamed(current).groupBy("_key", "_arrival", "_name").count()
        first = spellings.groupBy("_key").agg(
            F.min(F.struct("_arrival", (-F.col("count")).alias("n"), "_name")).alias("first")
        )
        # a window over the few new banks
        place = F.row_number().over(Window.orderBy("first._arrival", "_key"))
        top = known.select(F.coalesce(F.max("bank_id"), F.lit(0))).scalar()
        numbered = first.select((top + place).cast("int").alias("bank_id"), F.col("first._name").alias("bank_name"), "_key")
        numbered.checkpoint().coalesce(1).write.mode("append").parquet(os.path.join(self.root, "banks"))
