import random

from pyspark.sql import functions as F

from paystar.llm.components import components
from paystar.llm.tiles import STRIP_TILES, meetings, pack

REACH = [(0, 0), (0, 1), (1, -1), (1, 0), (1, 1)]


def test_each_pair_of_near_rows_meets_once(spark):
    draw = random.Random(5)
    rows = [(i, draw.choice("ab"), draw.randrange(-2, 3), draw.randrange(-2, 3)) for i in range(300)]
    rows += [(i, "a", 9, 9) for i in range(300, 380)]
    tiles = pack(spark.createDataFrame(rows, "id long, kind string, x int, y int"), ["kind", "x", "y"], ["id"], 3)
    seen = []
    for a, b, same in meetings(tiles.cache(), ["kind"], ("x", "y"), REACH, ["id"]).collect():
        seen += [(i, j) for i in a for j in b if i < j] if same else [(min(i, j), max(i, j)) for i in a for j in b]
    near = [
        (i, j)
        for i, kind, x, y in rows
        for j, other, u, v in rows
        if i < j and kind == other and abs(x - u) <= 1 and abs(y - v) <= 1
    ]
    assert sorted(seen) == sorted(near)


def test_tiles_of_one_cell_are_compared_by_many_tasks(spark):
    """No key gathers more than the pairs of two strips, however many tiles the cell has."""
    count = 20 * STRIP_TILES
    tiles = spark.range(count).select(
        F.lit(0).alias("x"), F.lit(0).alias("y"), F.col("id").alias("tile"), F.lit(count).cast("long").alias("tiles"), "id"
    )
    before = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    before["spark.sql.shuffle.partitions"] = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for key, value in zip(before, ("false", "-1", "50")):
            spark.conf.set(key, value)
        met = meetings(tiles, [], ("x", "y"), [(0, 0)], ["id"])
        sizes = [r["count"] for r in met.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert sum(sizes) == count * (count + 1) // 2
    assert len(sizes) > 40 and max(sizes) < sum(sizes) / 10


def test_components_of_hubs_chains_and_repeated_links(spark):
    draw = random.Random(8)
    links = [(5_000, i) for i in range(3_000, 4_500)] + [(0, i) for i in range(1, 900)] + [(2_000 + i, 2_001 + i) for i in range(60)]
    links += [(draw.randrange(1_000, 1_400), draw.randrange(1_000, 1_400)) for _ in range(250)] + [(7, 7), (0, 1)]
    nodes = sorted({n for a, b in links if a != b for n in (a, b)})
    root = {n: n for n in nodes}
    for _ in nodes:
        before = dict(root)
        for a, b in links:
            if a != b:
                root[a] = root[b] = min(root[a], root[b])
        if root == before:
            break
    draw.shuffle(links)
    found = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(found) == len(nodes) and {r.node: r.root for r in found} == root
