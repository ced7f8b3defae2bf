"""Assign rows to shards by descending a weighted tree of regions, racks and shards.

At each level every child of the node reached so far draws ``-ln(u) / weight`` from a hash of
the row's key and the child's name, and the smallest draw wins, so a child receives rows in
proportion to its weight.  A draw depends on nothing but the key, the child and its weight.
Changing a weight therefore moves rows only to or from that child, and movement stays inside
the subtrees whose weights change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paystar.llm.frames import running_totals, settled, table

#: region -> rack -> shard -> weight
Tree = dict[str, dict[str, dict[int, float]]]

#: Two regions of two racks of four equal shards.
SIXTEEN_SHARDS: Tree = {
    f"region{r}": {f"rack{r}{k}": {8 * r + 4 * k + s: 1.0 for s in range(4)} for k in range(2)} for r in range(2)
}


def with_new_region(tree: Tree, shard: int, weight: float = 1.0) -> Tree:
    """The tree with one more shard in a region of its own.

    No weight of an existing subtree changes, so the new shard takes rows only into itself.
    """
    return {**tree, f"region of {shard}": {f"rack of {shard}": {shard: weight}}}


def _weight(node: dict | float) -> float:
    return sum(map(_weight, node.values())) if isinstance(node, dict) else node


def _draw(key: Column, name: str, weight: float) -> Column:
    # 53 bits of the hash, moved into (0, 1) so that the logarithm is finite
    uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(name)), 11) + F.lit(0.5)) / F.lit(2.0**53)
    return -F.log(uniform) / F.lit(weight)


def shard_of(key: Column, tree: Tree) -> Column:
    """The shard of a key.  Children without weight receive nothing; a null key is a key like any other."""
    key = F.coalesce(key.cast("string"), F.lit("\0null"))

    def descend(node: dict, path: str) -> Column:
        open_to = {str(name): child for name, child in node.items() if _weight(child) > 0}
        if not open_to:
            raise ValueError(f"no child of {path or 'the tree'} has a positive weight")
        draws = {name: _draw(key, f"{path}/{name}", _weight(child)) for name, child in open_to.items()}
        least = F.least(*draws.values()) if len(draws) > 1 else next(iter(draws.values()))
        shard = None
        for name, child in open_to.items():
            below = descend(child, f"{path}/{name}") if isinstance(child, dict) else F.lit(int(name))
            won = draws[name] == least
            shard = F.when(won, below) if shard is None else shard.when(won, below)
        return shard

    return descend(tree, "").cast("int")


def assign_shards(docs: DataFrame, tree: Tree, grown: Tree | None = None) -> DataFrame:
    """Place every document in a shard and number the documents of each shard from 0.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns one row per input
    row: ``doc_id``, ``size`` (UTF-8 bytes of the text plus 1; a null text has 1), ``text_crc32``
    (a null text counts as empty), ``shard``, ``slot`` (gapless within the shard) and
    ``grown_shard`` (the shard under the tree ``grown``, null without one).  Repeated rows get the
    same shard and slots of their own.  An empty table gives an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    key = F.col("doc_id")
    placed = settled(
        docs.select(
            "doc_id",
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            shard_of(key, tree).alias("shard"),
            (shard_of(key, grown) if grown else F.lit(None).cast("int")).alias("grown_shard"),
        )
    )
    order = F.xxhash64("doc_id", "text_crc32", "size")
    numbered = running_totals(placed, "shard", order, ["doc_id", "size", "text_crc32"], F.lit(1), placed.count())
    return numbered.select(
        "doc_id", "size", "text_crc32", "shard", F.col("before").cast("long").alias("slot"), "grown_shard"
    )


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place all documents in 16 equal shards, and show where each would go with a seventeenth."""
    placed = assign_shards(table(spark, folder, "documents"), SIXTEEN_SHARDS, with_new_region(SIXTEEN_SHARDS, 16))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"
    )
