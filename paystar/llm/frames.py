"""Steps that several corpus operators share."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paystar.session import ensure_checkpoint_dir

#: Rows that one task numbers or sums in order.
ROWS_PER_RANGE = 50_000
#: Ranges of the key space at the least, so that a small input is spread as well.
LEAST_RANGES = 64
#: Text that a Python task looks at in one go.
PORTION_BYTES = 2 << 20


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table of a delivery folder."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def settled(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and write it to the shared checkpoint folder, which outlives a lost executor."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def running_totals(df: DataFrame, group: str, key: Column, ties: Sequence[str], value: Column, rows: int) -> DataFrame:
    """Add ``before``: the sum of ``value`` over the rows of the same group that come earlier.

    Rows are ordered by ``key``, a uniform 64-bit hash, then by ``ties``.  Equal slices of the key
    space hold about equal numbers of rows, so each slice is summed in a task of its own, however
    large its group is, and starts from the total of the slices before it.  ``df`` should be settled:
    it is read twice.  ``rows`` is its row count.
    """
    ranges = max(LEAST_RANGES, rows // ROWS_PER_RANGE)
    place = F.least(F.lit(ranges - 1), F.floor((key / F.lit(2.0**64) + 0.5) * ranges)).cast("long")
    cut = df.withColumns({"_key": key, "_range": place, "_value": value})
    earlier = (Window.unboundedPreceding, -1)
    inside = Window.partitionBy(group, "_range").orderBy("_key", *ties).rowsBetween(*earlier)
    ahead = Window.partitionBy("_group").orderBy("_slice").rowsBetween(*earlier)
    slices = cut.groupBy(F.col(group).alias("_group"), F.col("_range").alias("_slice")).agg(F.sum("_value").alias("_sum"))
    starts = slices.select("_group", "_slice", F.coalesce(F.sum("_sum").over(ahead), F.lit(0)).alias("_start"))
    within = cut.withColumn("_inside", F.coalesce(F.sum("_value").over(inside), F.lit(0)))
    same = F.col(group).eqNullSafe(F.col("_group")) & (F.col("_range") == F.col("_slice"))
    return within.join(starts, same, "left").withColumn("before", F.col("_inside") + F.col("_start")).drop(
        "_key", "_range", "_value", "_inside", "_group", "_slice", "_start"
    )


def crc_fold(key: str, folds: int) -> Column:
    """A row's fold from 0 on, by the CRC-32 of its key as text."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def sampled(rows: DataFrame, key: str, most: int) -> DataFrame:
    """About ``most`` rows at the most, drawn by a hash of their key; reruns draw the same ones."""
    share = min(1.0, most / max(1, rows.count()))
    return rows.where(F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1 << 32)) < int(share * (1 << 32)))


def sampled_of_each(rows: DataFrame, group: str, key: str, most: int) -> DataFrame:
    """As :func:`sampled`, but about ``most`` rows of every group at the most, so a rare group is drawn whole."""
    shares = rows.groupBy(group).agg(F.least(F.lit(1.0), most / F.count("*")).alias("_share"))
    draw = F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1 << 32))
    return rows.join(F.broadcast(shares), group).where(draw < F.col("_share") * (1 << 32)).drop("_share")


def portions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``PORTION_BYTES`` of text, or one longer text.

    A batch has a fixed number of rows, whatever their length; a task's memory shouldn't follow it.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // PORTION_BYTES
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1), len(batch)]
        for first, end in zip(edges, edges[1:]):
            yield batch.slice(first, end - first)


def scored_rows(docs: DataFrame, judge: Callable[[pa.Array], dict[str, np.ndarray]], made: str) -> DataFrame:
    """``doc_id`` of every row and the columns ``made`` that ``judge`` finds for its text."""
    names = [part.split()[0] for part in made.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            found = judge(batch["text"])
            yield pa.record_batch([batch["doc_id"], *(pa.array(found[c]) for c in names)], names=["doc_id", *names])

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, {made}")


def kept_rows(docs: DataFrame, good: Callable[[pa.Array], np.ndarray]) -> DataFrame:
    """The rows whose text is good, with all their columns as they are."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            yield batch.filter(pa.array(good(batch["text"]), pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def row_key() -> Column:
    """Tells a document apart from all others but exact copies with the same id; rows without an id come last."""
    return F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.xxhash64("text").alias("text"))
