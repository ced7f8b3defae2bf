"""Ranks and shares over a whole column without gathering it into one task.

``RANK() OVER (ORDER BY v DESC)`` with no partition sorts every row in a single
task.  :func:`rank_desc` gives the same ranks with the work spread out: rows are
first reduced to their distinct values with a multiplicity (so a value shared by
a third of all rows is one row), the distinct values are range-partitioned in
descending order and written once with ``checkpoint()`` so each keeps its
partition number, and a value's rank is one plus the rows of all earlier
partitions plus the rows of larger values in its own partition.  Only one row
per partition is ever brought together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paystar.operators.joins import checked_broadcast, null_safe_join
from paystar.session import ensure_checkpoint_dir


def rank_desc(df: DataFrame, value: str, out: str, within: Sequence[str] = (), running: str | None = None) -> DataFrame:
    """``df`` with ``out``: the SQL ``RANK()`` of ``value`` among rows alike in ``within``, highest first, NULLs last.

    ``running`` names a further column: the sum of ``value`` over all rows with this rank or a better one.
    """
    ensure_checkpoint_dir(df.sparkSession)
    order = F.col(value).desc_nulls_last()
    counts = df.groupBy(*within, value).agg(F.count(F.lit(1)).alias("_n"))
    placed = (
        counts.repartitionByRange(*within, order)
        .withColumn("_p", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    # One row per range partition and group: the group's rows of all partitions before it.
    before = Window.partitionBy(*within).orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        placed.groupBy(*within, "_p")
        .agg(F.sum("_n").alias("_pn"), F.sum(F.col(value) * F.col("_n")).alias("_pv"))
        .select(
            *within,
            "_p",
            F.coalesce(F.sum("_pn").over(before), F.lit(0)).alias("_offset"),
            F.coalesce(F.sum("_pv").over(before), F.lit(0)).alias("_ahead"),
        )
    )
    inside = Window.partitionBy(*within, "_p").orderBy(order)
    larger = inside.rowsBetween(Window.unboundedPreceding, -1)
    so_far = F.sum(F.col(value) * F.col("_n")).over(inside.rowsBetween(Window.unboundedPreceding, 0))
    ranks = null_safe_join(placed, checked_broadcast(offsets), [*within, "_p"]).select(
        *within,
        value,
        (F.lit(1) + F.col("_offset") + F.coalesce(F.sum("_n").over(larger), F.lit(0)))
        .cast("int")
        .alias(out),
        *([(F.col("_ahead") + F.coalesce(so_far, F.lit(0))).alias(running)] if running else []),
    )
    return null_safe_join(df, ranks, [*within, value])


def column_total(df: DataFrame, column: str) -> Column:
    """The sum of ``column`` over all rows of ``df``, as a scalar subquery.

    Spark computes the total once as a separate aggregate (partial sums per task,
    one row at the end) and hands the value to every task, instead of running a
    window over all rows in a single task.
    """
    return df.select(F.sum(column)).scalar()
