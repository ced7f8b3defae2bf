"""Near-duplicate embeddings by exact cosine, compared tile by tile in the order of principal components.

Vectors are scaled to length 1 and rotated so that the dimensions with the most variance come first.
The product of two vectors is accumulated over these leading dimensions; what the rest can still add
is at most the product of the two suffix norms, and a pair is dropped as soon as the threshold is out
of reach.  The same bound gives the cells: linked vectors are close in the first two components, so
only neighbouring cells are compared.  Pairs that survive are decided by their cosine in double
precision on the vectors as given.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystar.llm.components import components, smallest_reachable
from paystar.llm.frames import settled, table
from paystar.llm.tiles import meetings, pack

#: Cosine from which two vectors are linked.
THRESHOLD = 0.98
#: Vectors from which the rotation is fitted.  It decides only how fast pairs are dropped.
ROTATION_SAMPLE = 8_192
#: Vectors in a tile, pairs compared by one array operation, and dimensions added at a time.
TILE_ROWS, BLOCK_PAIRS, STEP = 4_096, 1 << 18, 16
#: Slack of the bounds, far above rounding errors and far below any gap that matters for speed.
SLACK = 1e-6

#: Cells of neighbours in the first two components, each pair of cells in one direction.
REACH = [(0, 0), (0, 1), (1, -1), (1, 0), (1, 1)]

Rotations = dict[int, np.ndarray]


def _usable(vector: np.ndarray | None) -> bool:
    return vector is not None and len(vector) > 0 and bool(np.isfinite(vector).all()) and bool(vector.any())


def _doubles(column: pa.Array) -> list[np.ndarray | None]:
    """The vectors of a list column; one with a null component is None."""
    return [
        None if x is None or x.null_count else x.to_numpy(zero_copy_only=False).astype(float)
        for x in (v.values if v.is_valid else None for v in column)
    ]


def fit_rotations(vectors: DataFrame) -> Rotations:
    """For each length of vectors, the principal axes by falling variance, from a bounded sample."""
    share = min(1.0, ROTATION_SAMPLE / max(1, vectors.count()))
    by_length: dict[int, list[np.ndarray]] = {}
    for row in vectors.select("embedding").sample(share, seed=7).limit(2 * ROTATION_SAMPLE).toLocalIterator():
        if row[0] and None not in row[0] and _usable(v := np.array(row[0], float)):
            by_length.setdefault(len(v), []).append(v / np.linalg.norm(v))
    return {d: np.linalg.eigh(np.cov(np.array(v).T, bias=True).reshape(d, d))[1][:, ::-1] for d, v in by_length.items()}


def _prepare(batches: Iterator[pa.RecordBatch], rotations: Rotations, threshold: float) -> Iterator[pa.RecordBatch]:
    width = np.sqrt(2 - 2 * threshold) * (1 + SLACK) + SLACK
    for batch in batches:
        out: dict[str, list] = {x: [] for x in ("digest", "length", "x", "y", "vector")}
        for vector, label, vec_id in zip(_doubles(batch["embedding"]), batch["label"], batch["vec_id"]):
            row = [None] * 5
            if _usable(vector) and label.is_valid and vec_id.is_valid:
                vector = vector + 0.0  # -0.0 equals 0.0
                data, d = vector.tobytes(), len(vector)
                first = (vector / np.linalg.norm(vector) @ rotations.get(d, np.eye(d)))[:2]
                cell = [int(c) for c in np.floor(first / width)] + [0, 0]
                row = [blake2b(data, digest_size=16).digest(), d, cell[0], cell[1], data]
            for column, value in zip(out.values(), row):
                column.append(value)
        kinds = (pa.binary(), pa.int32(), pa.int32(), pa.int32(), pa.binary())
        made = [pa.array(v, k) for v, k in zip(out.values(), kinds)]
        yield pa.record_batch([batch["vec_id"], batch["label"], *made], names=["vec_id", "label", *out])


def linked_pairs(a: np.ndarray, b: np.ndarray, rotation: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Places of all pairs of rows of a and b whose cosine is ``threshold`` or more."""
    lengths = [np.linalg.norm(m, axis=1) for m in (a, b)]
    turned = [m / n[:, None] @ rotation for m, n in zip((a, b), lengths)]
    left = [np.sqrt(np.cumsum(m[:, ::-1] ** 2, axis=1)[:, ::-1]) for m in turned]  # norms from each dimension on
    left = [np.hstack([m, np.zeros((len(m), 1))]) for m in left]
    d, step, found = a.shape[1], max(1, BLOCK_PAIRS // len(b)), []
    for i in range(0, len(a), step):
        rows, k = slice(i, i + step), min(STEP, d)
        product = turned[0][rows, :k] @ turned[1][:, :k].T
        x, y = np.nonzero(product + np.outer(left[0][rows, k], left[1][:, k]) >= threshold - SLACK)
        product, x = product[x, y], x + i
        while k < d:
            product += np.einsum("ij,ij->i", turned[0][x, k : k + STEP], turned[1][y, k : k + STEP])
            k = min(k + STEP, d)
            near = product + left[0][x, k] * left[1][y, k] >= threshold - SLACK
            product, x, y = product[near], x[near], y[near]
        near = np.einsum("ij,ij->i", a[x], b[y]) / (lengths[0][x] * lengths[1][y]) >= threshold
        found.append((x[near], y[near]))
    return tuple(map(np.concatenate, zip(*found)))


def _compare(batches: Iterator[pa.RecordBatch], rotations: Rotations, threshold: float) -> Iterator[pa.RecordBatch]:
    """For each pair of tiles: the links of each vector there, and the first one that it reaches."""
    for batch in batches:
        for i in range(len(batch)):
            ids, copies, rows = (
                [batch[f"{side}_{c}"][i].values for side in "ab"] for c in ("first_id", "copies", "vector")
            )
            a, b = (np.array([np.frombuffer(v.as_buffer()) for v in m]) for m in rows)
            x, y = linked_pairs(a, b, rotations.get(a.shape[1], np.eye(a.shape[1])), threshold)
            ids, copies = ([m.to_numpy() for m in pair] for pair in (ids, copies))
            if batch["same"][i].as_py():
                x, y = x[x != y], y[x != y]
                links, ids = np.bincount(x, copies[0][y], len(a)), ids[0]
            else:
                links = np.concatenate([np.bincount(x, copies[1][y], len(a)), np.bincount(y, copies[0][x], len(b))])
                ids, y = np.concatenate(ids), y + len(a)
            order = np.argsort(ids)  # so that the first place reached is the smallest id
            place = np.empty_like(order)
            place[order] = np.arange(len(ids))
            root = ids[order[smallest_reachable(len(ids), place[x], place[y])[place]]]
            tied = np.flatnonzero(links)
            yield pa.record_batch({"id": ids[tied], "links": links[tied].astype(np.int64), "root": root[tied]})


def near_duplicate_vectors(embeddings: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Number of near-duplicates and component of every vector.

    ``embeddings`` needs ``vec_id`` (a long, unique), ``embedding`` and ``label``; other columns are
    ignored.  Two vectors are linked if their labels and lengths are equal and their cosine is
    ``threshold`` or more.  Returns one row per input row: ``vec_id``, ``n_links``, ``component_id``
    (the smallest ``vec_id`` reachable over links, itself included) and ``kept`` (it is that one).
    A vector that is null, empty or zero, or has a null or non-finite component, or has no label or
    ``vec_id``, has no links.  Exact copies are compared once and count as often as they occur.
    """
    source = embeddings.select("vec_id", "embedding", "label")
    rotations = fit_rotations(source)
    label = dict(embeddings.dtypes)["label"]
    made = f"vec_id long, label {label}, digest binary, length int, x int, y int, vector binary"
    source = source.withColumn("vec_id", F.col("vec_id").cast("long"))
    vectors = settled(source.mapInArrow(partial(_prepare, rotations=rotations, threshold=threshold), made))
    classes = settled(
        vectors.where("digest is not null")
        .groupBy("label", "length", "x", "y", "digest")
        .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"), F.first("vector").alias("vector"))
    )
    item = ["first_id", "copies", "vector"]
    tiles = settled(pack(classes, ["label", "length", "x", "y"], item, TILE_ROWS))
    met = meetings(tiles, ["label", "length"], ("x", "y"), REACH, item)
    run = partial(_compare, rotations=rotations, threshold=threshold)
    links = settled(met.mapInArrow(run, "id long, links long, root long"))
    linked = links.groupBy("id").agg(F.sum("links").alias("links"))
    roots = components(links.select("id", "root"))
    known = (
        classes.select(F.col("label").alias("of"), F.col("digest").alias("known"), "first_id", "copies")
        .join(linked, F.col("first_id") == F.col("id"), "left")
        .join(roots, F.col("first_id") == F.col("node"), "left")
        .select(
            "of",
            "known",
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
            F.coalesce("root", "first_id").alias("component_id"),
        )
    )
    same = (F.col("digest") == F.col("known")) & (F.col("label") == F.col("of"))
    found = vectors.select("vec_id", "label", "digest").join(known, same, "left")
    component = F.coalesce("component_id", "vec_id")
    return found.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def dedup_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups among all embeddings of the same label."""
    return near_duplicate_vectors(table(spark, folder, "embeddings"))
