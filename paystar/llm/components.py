"""Connected components of links between rows, without gathering them in one place."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystar.llm.frames import settled

#: Hubs at the most whose neighbours are found by broadcast.
LARGE_HUBS = 1_000


def smallest_reachable(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For places 0 to n - 1 linked by pairs (a, b): the smallest place that each one reaches."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        for side in (a, b, root[a], root[b]):
            np.minimum.at(new, side, low)
        new = new[new]
        if np.array_equal(new, root):
            return root
        root = new


def _hung(edges: DataFrame, count: int) -> tuple[DataFrame, DataFrame]:
    """``edges`` with ``least``, the smallest of ``high`` and its neighbours; and that of each ``high`` alone.

    ``count`` is the number of edges at the most.  The hubs that have more than their share of them, ``LARGE_HUBS`` at
    the most, are broadcast, so that their neighbours stay spread; all others are joined by a shuffle.
    """
    nearest = edges.groupBy(F.col("high").alias("hub")).agg(F.min("low").alias("least"), F.count("*").alias("degree"))
    nearest = nearest.withColumn("least", F.least("least", "hub"))
    at_hub = F.col("high") == F.col("hub")
    large = F.broadcast(nearest.where(F.col("degree") > count / LARGE_HUBS))
    near_large = edges.join(large, at_hub)
    others = edges.join(large, at_hub, "left_anti").join(nearest.where(F.col("degree") <= count / LARGE_HUBS), at_hub)
    return near_large.union(others).select("high", "low", "least"), nearest.select("hub", "least")


def components(links: DataFrame) -> DataFrame:
    """Component of every linked id.

    ``links`` has two columns of long ids, in any direction and number.  Returns ``node`` and
    ``root``, the smallest id reachable from it, for every id that has a link to another one.

    Each turn hangs the larger neighbours of every node on its smallest neighbour, then all smaller
    ones, until only stars are left; their number grows with the logarithm of the longest chain.
    """
    a, b = links.columns
    edges = settled(
        links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct()
    )
    state = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == state or now[0] == 0:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("root")).union(
                edges.select("low", "low").distinct()
            )
        state = now
        both = edges.union(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
        above = _hung(both, 2 * now[0])[0].where("low > high").select(F.col("low").alias("high"), F.col("least").alias("low"))
        below, lowest = _hung(above, 2 * now[0])
        edges = settled(below.where("low != least").select("low", "least").union(lowest).toDF("high", "low").distinct())
