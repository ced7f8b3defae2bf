"""Compare all rows of neighbouring cells tile by tile.

Rows are put into cells such that rows in cells further apart than a few steps can't match.  A
cell's rows are packed into tiles of bounded size, and each tile meets the tiles of its own and the
neighbouring cells.  A large cell becomes many tiles, so no task holds or compares a whole cell.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Tiles of a cell that are compared under one key: at most the square of it in pairs.
STRIP_TILES = 8


def pack(rows: DataFrame, cell: Sequence[str], item: Sequence[str], most: int) -> DataFrame:
    """Pack the columns ``item`` of each cell's rows into tiles of about ``most`` rows at the most.

    Returns the cell, ``tile`` (its number in the cell), ``tiles`` (how many the cell has) and one
    array for each column of ``item``.
    """
    counts = rows.groupBy(*cell).agg(F.ceil(F.count("*") / most).alias("tiles"))
    dealt = rows.join(counts, [*cell]).withColumn("tile", F.pmod(F.xxhash64(item[0]), "tiles"))
    packed = dealt.groupBy(*cell, "tile", "tiles").agg(F.collect_list(F.struct(*item)).alias("_items"))
    return packed.select(*cell, "tile", "tiles", *(F.col(f"_items.{x}").alias(x) for x in item))


def meetings(
    tiles: DataFrame, within: Sequence[str], steps: tuple[str, str], reach: Sequence[tuple[int, int]], item: Sequence[str]
) -> DataFrame:
    """Pairs of tiles to compare, each pair once.

    Two tiles meet if the columns ``within`` are equal and the ``steps`` columns differ by one of
    ``reach``, which holds (0, 0) and one direction of each other step.  Returns the columns of
    ``item`` as ``a_...`` and ``b_...``, and ``same``, which is true where a tile meets itself.

    The tiles of a cell are cut into strips of ``STRIP_TILES``, and two strips meet under a key of
    their own.  So the pairs of a large cell spread over many tasks, each with a bounded number of them,
    and a tile is sent only to cells that exist, once for each strip there.
    """
    x, y = steps
    cell = [*within, x, y]
    cells = tiles.groupBy(*cell).agg(F.ceil(F.max("tiles") / STRIP_TILES).alias("strips"))
    moves = F.array(*(F.struct(F.lit(i).alias("dx"), F.lit(j).alias("dy")) for i, j in reach))
    visits = cells.withColumnRenamed("strips", "a_strips").withColumn("_move", F.explode(moves))
    visits = visits.withColumns({x: F.col(x) + F.col("_move.dx"), y: F.col(y) + F.col("_move.dy")})
    pairs = visits.join(cells.withColumnRenamed("strips", "b_strips"), cell)
    strip = F.floor(F.col("tile") / STRIP_TILES)
    home = (F.col("_move.dx") == 0) & (F.col("_move.dy") == 0)

    def dealt(side: str, met: DataFrame, others: Column) -> DataFrame:
        """The tiles of one side, once for each strip of the other side that they meet."""
        other = "b" if side == "a" else "a"
        return tiles.join(met, cell).select(
            *within,
            (F.col(x) + (F.col("_move.dx") if side == "a" else 0)).alias(x),
            (F.col(y) + (F.col("_move.dy") if side == "a" else 0)).alias(y),
            "_move",
            strip.alias(f"{side}_strip"),
            F.explode(others).alias(f"{other}_strip"),
            F.col("tile").alias(f"{side}_tile"),
            *(F.col(c).alias(f"{side}_{c}") for c in item),
        )

    left = pairs.withColumns({x: F.col(x) - F.col("_move.dx"), y: F.col(y) - F.col("_move.dy")})
    a = dealt("a", left, F.sequence(F.when(home, strip).otherwise(0), F.col("b_strips") - 1))
    b = dealt("b", pairs, F.sequence(F.lit(0).cast("long"), F.when(home, strip).otherwise(F.col("a_strips") - 1)))
    met = a.join(b, [*cell, "_move", "a_strip", "b_strip"]).where(~home | (F.col("a_tile") <= F.col("b_tile")))
    return met.select(
        *(f"{side}_{c}" for side in "ab" for c in item), (home & (F.col("a_tile") == F.col("b_tile"))).alias("same")
    )
