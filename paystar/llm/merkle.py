"""A Merkle manifest of a dataset: proof that a row belongs to it unchanged.

Every row is a leaf with a digest of its columns.  The leaves of each group, in the order of their ids, form a
tree: runs of consecutive nodes are hashed into parents until one node is left, the group's root.  The
groups' roots form a tree of their own, whose root stands for the dataset.

Each level joins the nodes with themselves by the computed slots of their siblings; the rows in the first
slot of a run then emit the parents.  On the way back down each node takes over the siblings of its
parent, so that each row ends up with all that it takes to work out the root again.  Everything but the
first pass handles digests only, and no task holds more than a part of a group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paystar.session import run_folder

#: Nodes under one parent.
FAN_OUT = 2
#: How levels are joined.  A broadcast table takes some 30 MB of Spark's driver however few rows it has, and a tall tree has many levels.
JOIN = "merge"


def stored(df: DataFrame) -> DataFrame:
    """``df`` as a table in the shared folder.

    A checkpoint would carry over what Spark has inferred of the columns, which doubles from level to level.
    """
    path = run_folder(df.sparkSession, "merkle")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def hex_text(*digests: Column) -> Column:
    """Digests as joined lower-case hexadecimal text; a null adds nothing."""
    return F.concat(*(F.coalesce(F.lower(F.hex(d)), F.lit("")) for d in digests))


def node_digest(*parts: Column) -> Column:
    """SHA-256 of digests that are joined as hexadecimal text."""
    return F.unhex(F.sha2(hex_text(*parts), 256))


def row_digest(*columns: Column) -> Column:
    """SHA-256 of a row's values.

    Each value is preceded by its length in bytes and a colon, and a null is a hyphen, so no two rows read alike.
    """
    texts = [c.cast("string").cast("binary") for c in columns]
    sized = (F.concat(F.concat(F.octet_length(t).cast("string"), F.lit(":")).cast("binary"), t) for t in texts)
    return F.unhex(F.sha2(F.concat(*(F.coalesce(s, F.lit("-").cast("binary")) for s in sized)), 256))


def number_leaves(leaves: DataFrame) -> DataFrame:
    """Add ``slot``, the row's place by ``order`` in its ``group`` from 0 without gaps, and ``size``, the rows of the group.

    Rows are range-partitioned over all groups and stored, so that each keeps its part; a slot is the rows of
    the group in earlier parts plus those before it in its own.  A large group fills many parts.
    """
    parts = stored(leaves.repartitionByRange("group", "order").withColumn("_part", F.spark_partition_id()))
    whole = Window.partitionBy("group")
    ahead = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.groupBy("group", "_part").agg(F.count("*").alias("_n")).select(
        "group", "_part", F.coalesce(F.sum("_n").over(ahead), F.lit(0)).alias("_start"), F.sum("_n").over(whole).alias("size")
    )
    inside = F.row_number().over(Window.partitionBy("group", "_part").orderBy("order")) - 1
    placed = parts.withColumn("_inside", inside).join(starts.hint(JOIN), ["group", "_part"])
    return placed.withColumn("slot", F.col("_start") + F.col("_inside")).drop("_part", "_inside", "_start")


def with_siblings(nodes: DataFrame, fan_out: int) -> DataFrame:
    """Add ``left`` and ``right``: the digests of the run's earlier and of its later nodes, null without any."""
    place = F.col("slot") % fan_out
    found, earlier, later = nodes, [], []
    for step in range(1, fan_out):
        beside = F.col("slot").bitwiseXOR(F.lit(1)) if fan_out == 2 else F.col("slot") - place + (place + step) % fan_out
        others = nodes.select("group", F.col("slot").alias("_beside"), F.col("digest").alias(f"_step{step}"))
        found = found.withColumn("_beside", beside).join(others.hint(JOIN), ["group", "_beside"], "left").drop("_beside")
        # a step beyond the end of the run comes round to its start
        later.append(F.when(place + step < fan_out, F.col(f"_step{step}")))
        earlier.append(F.when(place + step >= fan_out, F.col(f"_step{step}")))
    return found.select(*nodes.columns, _joined(earlier).alias("left"), _joined(later).alias("right"))


def _joined(digests: list[Column]) -> Column:
    whole = F.concat(*(F.coalesce(d, F.lit(b"")) for d in digests))
    return F.when(F.octet_length(whole) > 0, whole)


def build_levels(leaves: DataFrame, fan_out: int) -> tuple[list[DataFrame], DataFrame]:
    """Hash the leaves of every group (``group``, ``slot``, ``size``, ``digest``) into one root.

    Returns the levels from the leaves up, each node with its siblings, and the roots.  The root of a small group
    waits unchanged in the upper levels until the largest group is done.
    """
    nodes = leaves.select("group", "slot", "size", "digest")
    widest, levels = nodes.agg(F.max("size")).first()[0] or 1, []
    while widest > 1:
        level = stored(with_siblings(nodes, fan_out))
        levels.append(level)
        hashed = node_digest(F.col("left"), F.col("digest"), F.col("right"))
        nodes = level.where(F.col("slot") % fan_out == 0).select(
            "group",
            F.floor(F.col("slot") / fan_out).alias("slot"),
            F.ceil(F.col("size") / fan_out).alias("size"),
            F.when(F.col("size") > 1, hashed).otherwise(F.col("digest")).alias("digest"),
        )
        widest = -(-widest // fan_out)
    return levels, nodes.select("group", "digest")


def hand_down(levels: Sequence[DataFrame], roots: DataFrame, fan_out: int) -> DataFrame:
    """``siblings`` of every leaf: one entry for each level of its line, from the leaf up, then those of its root in ``roots``."""
    above = roots.withColumn("slot", F.lit(0).cast("long"))
    for level in reversed(levels):
        parents = stored(above).withColumnRenamed("slot", "_parent")  # keeps each level a small job of its own
        own = F.when(F.col("size") > 1, F.array(F.struct("left", "right"))).otherwise(F.array().cast(_SIBLINGS))
        above = level.withColumn("_parent", F.floor(F.col("slot") / fan_out)).join(parents.hint(JOIN), ["group", "_parent"]).select(
            "group", "slot", F.concat(own, "siblings").alias("siblings"), *[c for c in roots.columns if c not in ("group", "siblings")]
        )
    return above


_SIBLINGS = "array<struct<left: binary, right: binary>>"


def manifest(leaves: DataFrame, order: Sequence[str], fan_out: int = FAN_OUT) -> DataFrame:
    """Prove every leaf.

    ``leaves`` has ``group`` (text; null is a group, and the first), ``digest``, the columns ``order`` that sort
    a group, and any others.  Rows alike in ``order`` are sorted by digest.  Added, in place of columns so named, are
    ``slot`` (place in the group), ``subroot`` (root of the group), ``root`` (of all) and ``siblings``, from which
    :func:`fold` works out the root.
    A group of one leaf has that leaf as its root.  An empty table gives no rows.
    """
    keyed = leaves.select(
        F.coalesce(F.concat(F.lit("="), "group"), F.lit("")).alias("group"),  # sorts nulls first and joins them
        F.struct(*order, "digest").alias("order"),
        "digest",
        F.struct("*").alias("row"),
    )
    numbered = stored(number_leaves(keyed))
    levels, subroots = build_levels(numbered, fan_out)
    ranked = stored(number_leaves(stored(subroots.select(F.lit("").alias("group"), F.col("group").alias("order"), "digest"))))
    top_levels, root = build_levels(ranked, fan_out)
    start = root.select("group", F.array().cast(_SIBLINGS).alias("siblings"), F.col("digest").alias("root"))
    above = ranked.select("slot", F.col("order").alias("group"), F.col("digest").alias("subroot")).join(
        hand_down(top_levels, start, fan_out).drop("group"), "slot"
    )
    lines = hand_down(levels, above.drop("slot"), fan_out)
    own = ["slot", "subroot", "root", "siblings"]
    return numbered.join(lines.hint(JOIN), ["group", "slot"]).select(*(F.col(f"row.`{c}`") for c in leaves.columns if c not in own), *own)


def fold(leaf: Column, siblings: Column) -> Column:
    """The root that follows from a leaf's digest and its siblings."""
    return F.aggregate(siblings, leaf, lambda digest, level: node_digest(level["left"], digest, level["right"]))


def proof_text(siblings: Column) -> Column:
    """All sibling digests, level by level and left to right, as hexadecimal text."""
    return F.array_join(F.transform(siblings, lambda level: hex_text(level["left"], level["right"])), "")
