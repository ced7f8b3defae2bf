"""Join helpers that keep the broadcast decision honest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A dimension side of at most this many bytes is broadcast to every task.
BROADCAST_MAX_BYTES = 16 << 20
HASHES_MAX_BYTES = 64 << 20


def checked_broadcast(small: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Mark ``small`` for broadcast only after measuring its size.

    The side should be stored or cheap to compute, since measuring runs it.  Beyond the
    limit the DataFrame is returned unchanged, so the join falls back to a shuffle join
    (with adaptive skew handling).
    """
    texts = [F.coalesce(F.octet_length(c), F.lit(0)) for c, kind in small.dtypes if kind == "string"]
    width = sum(texts, F.lit(16 * len(small.columns)))
    size = small.agg(F.sum(width)).first()[0] or 0
    return F.broadcast(small) if size <= max_bytes else small


def rows_with_ids(rows: DataFrame, column: Column, ids: DataFrame) -> DataFrame:
    """Rows whose id, in ``column``, is in the single column of ``ids``.

    Ids are compared by their hashes, and up to :data:`HASHES_MAX_BYTES` of these are broadcast, so the rows are not shuffled
    for some millions of ids.  Two ids with one hash let in a row too many.
    """
    hashes = ids.select(F.xxhash64(ids.columns[0]).alias("_hash")).distinct().checkpoint()
    return rows.withColumn("_hash", F.xxhash64(column)).join(checked_broadcast(hashes, HASHES_MAX_BYTES), "_hash", "left_semi").drop("_hash")


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Left join on ``keys``, of which NULLs match each other; each key is kept once."""
    renamed = right.withColumnsRenamed({k: f"_r_{k}" for k in keys})
    matches = [F.col(k).eqNullSafe(F.col(f"_r_{k}")) for k in keys]
    return left.join(renamed, matches, "left").drop(*[f"_r_{k}" for k in keys])
