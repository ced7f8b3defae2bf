"""Structured Streaming ingestion of payment feeds into the incremental store.

Each feed, the flat export or the spreadsheet workbooks, is a file stream with a checkpoint folder
of its own.  Every micro-batch goes into a :class:`~paystar.plans.incremental.BatchStore`, where the
newest version per transaction id wins however late it arrives.  So no watermark is used and no late
or corrected row is ever dropped, and the result does not depend on how rows are split into
micro-batches or on which feed runs first.  A micro-batch that Spark runs again after a restart is
recognised by its feed and epoch, and skipped.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paystar.plans.incremental import BatchStore
from paystar.session import run_folder
from paystar.sources import fs
from paystar.sources.schemas import EXPORT_SCHEMA, WORKBOOK_FILE_SCHEMA
from paystar.sources.tables import Inputs, table_path
from paystar.sources.workbooks import workbooks_as_export


def file_stream(spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file, or a folder of them, as a stream of arriving rows."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fs.is_file(spark, path):
        # A single file: stream its folder, restricted to that file's name.
        folder, name = os.path.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def run_feed(
    rows: DataFrame,
    store: BatchStore,
    checkpoint: str,
    as_export: Callable[[DataFrame], DataFrame] = lambda batch: batch,
) -> None:
    """Store every row that a stream has available, then stop; ``as_export`` gives a batch the export's columns."""

    def load(batch: DataFrame, epoch: int) -> None:
        # epochs count from 0 in every stream, so the stream's folder tells them apart
        store.load_epoch(as_export(batch), checkpoint, epoch)

    writer = rows.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
    writer.trigger(availableNow=True).start().awaitTermination()


def _stored_export(spark: SparkSession, folder: str, root: str) -> BatchStore:
    inputs = Inputs.load(spark, folder)
    store = BatchStore(spark, os.path.join(root, "store"), inputs.bank_list, inputs.value_domains)
    export = file_stream(spark, table_path(folder, "payment_export"), EXPORT_SCHEMA)
    run_feed(export, store, os.path.join(root, "stream-checkpoint"))
    return store


def stream_export_ingest(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Current transaction fact maintained from the export read as a stream.

    The store and the stream's progress lie under ``root``; a later call with the same one resumes there.
    """
    return _stored_export(spark, folder, root or run_folder(spark, "stream-store")).fact().select(
        "transaction_id",
        "date_id",
        "amount",
        "status",
        "sent_bank_id",
        "received_bank_id",
        "currency",
        "amount_exceeds_balance",
    )


def stream_daily_totals(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Successful count and value per day, kept current from the export read as a stream.

    ``root`` is as in :func:`stream_export_ingest`.  Each run leaves the totals as a table under ``root``.
    """
    root = root or run_folder(spark, "stream-store")
    table = os.path.join(root, "daily-totals", uuid4().hex)
    _stored_export(spark, folder, root).daily_totals().write.parquet(table)
    return spark.read.parquet(table).select(
        F.col("date_id").cast("int"), F.col("txn_count").cast("bigint"), F.col("total_value").cast("double")
    )


def stream_all_sources(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Current transaction fact from two feeds, the flat export and the workbooks, in one store.

    Each feed keeps its own progress under ``root``, so either can stop and resume alone.
    """
    root = root or run_folder(spark, "stream-store")
    store = _stored_export(spark, folder, root)
    workbooks = file_stream(spark, table_path(folder, "export_workbooks"), WORKBOOK_FILE_SCHEMA)
    run_feed(workbooks, store, os.path.join(root, "workbook-checkpoint"), workbooks_as_export)
    return store.fact().select(
        "transaction_id",
        "date_id",
        "amount",
        "sent_bank_id",
        "received_bank_id",
        "status",
        "purpose",
        "currency",
        "amount_exceeds_balance",
    )
