"""Near-duplicate documents by SimHash fingerprints and exact tiled comparison.

Every distinct fingerprint is compared with every other one that can be within the radius, by
exclusive-or and bit counts over numpy tiles.  Fingerprints are put into cells by the number of ones
in their upper and lower halves; a changed bit changes one of the two counts by one, so tiles whose
counts differ by more than the radius are skipped without losing a link.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystar.llm.components import components, smallest_reachable
from paystar.llm.frames import portions, row_key, settled, table
from paystar.llm.text_arrays import utf8
from paystar.llm.tiles import meetings, pack

#: Words in a shingle.
SHINGLE_WORDS = 4
#: Most differing bits of two linked fingerprints.
MOST_BITS = 4
#: Seed of the shingle hash.
SEED = 42
#: Fingerprints in a tile, and pairs compared by one array operation.
TILE_ROWS, BLOCK_PAIRS = 32_768, 1 << 20

_hash = partial(xxhash.xxh64_intdigest, seed=SEED)


def fingerprint(text: bytes, words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text; 0 for a text without words.

    A-Z count as lower case, words are split at ASCII white space, and a text of fewer words than a
    shingle is one shingle.  A bit is 1 if it is set in over half of the shingles' hashes.
    """
    tokens = text.lower().split()
    if not tokens:
        return 0
    shingles = zip(*(tokens[i:] for i in range(words))) if len(tokens) >= words else [tokens]
    hashes = np.fromiter(map(_hash, map(b" ".join, shingles)), "<u8")
    ones = np.zeros(64, np.int64)
    for part in np.split(hashes, range(1 << 15, len(hashes), 1 << 15)):
        ones += np.unpackbits(part.view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def add_fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (a long) of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            prints = np.fromiter((fingerprint(t, words) for t in utf8(batch["text"])), np.uint64, len(batch))
            yield pa.record_batch({"doc_id": batch["doc_id"], "fingerprint": prints.view(np.int64)})

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, fingerprint long")


def _close(a: np.ndarray, b: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of all pairs of a and b that differ in ``radius`` bits or fewer."""
    step, found = max(1, BLOCK_PAIRS // len(b)), []
    for i in range(0, len(a), step):
        x, y = np.nonzero(np.bitwise_count(a[i : i + step, None] ^ b) <= radius)
        found.append((x + i, y))
    return tuple(map(np.concatenate, zip(*found)))


def _contract(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """For each pair of tiles, tie every linked fingerprint to the first one that it reaches there."""
    for batch in batches:
        for i in range(len(batch)):
            a, b = (batch[c][i].values.to_numpy().view(np.uint64) for c in ("a_fingerprint", "b_fingerprint"))
            x, y = _close(a, b, radius)
            both = a if batch["same"][i].as_py() else np.concatenate([a, b])
            root = smallest_reachable(len(both), x, y if both is a else y + len(a))
            tied = np.flatnonzero(root != np.arange(len(both)))
            yield pa.record_batch({"a": both[tied].view(np.int64), "b": both[root[tied]].view(np.int64)})


def link_fingerprints(prints: DataFrame, radius: int = MOST_BITS) -> DataFrame:
    """Links that tie together all distinct values of ``fingerprint`` within the radius, directly or by others."""
    halves = {
        "upper": F.bit_count(F.shiftrightunsigned("fingerprint", 32)),
        "lower": F.bit_count(F.col("fingerprint").bitwiseAND(F.lit(0xFFFFFFFF))),
    }
    tiles = pack(prints.select("fingerprint").withColumns(halves), ["upper", "lower"], ["fingerprint"], TILE_ROWS)
    span = range(-radius, radius + 1)
    reach = [(x, y) for x in span for y in span if abs(x) + abs(y) <= radius and (x, y) >= (0, 0)]
    met = meetings(settled(tiles), [], ("upper", "lower"), reach, ["fingerprint"])
    return met.mapInArrow(partial(_contract, radius=radius), "a long, b long")


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, radius: int = MOST_BITS) -> DataFrame:
    """Fingerprint and component of every document.

    ``docs`` needs ``doc_id`` (a long) and ``text``; other columns are ignored.  Returns one row per
    input row: ``doc_id``, ``fingerprint`` (a long) and ``component_id``, the smallest ``doc_id``
    reachable over fingerprints that differ in ``radius`` bits or fewer.  A null or empty text has
    fingerprint 0, which links like any other.  A null ``doc_id`` is never the smallest; a component
    of such rows alone has a null ``component_id``.
    """
    prints = settled(add_fingerprints(docs, words))
    classes = settled(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    roots = components(link_fingerprints(classes, radius))
    linked = classes.join(roots, F.col("fingerprint") == F.col("node"))
    firsts = linked.groupBy(F.col("root").alias("of")).agg(F.min("first_id").alias("least_id"))
    moved = linked.join(firsts, F.col("root") == F.col("of")).select(F.col("fingerprint").alias("moved"), "least_id")
    known = classes.join(moved, F.col("fingerprint") == F.col("moved"), "left").select(
        F.col("fingerprint").alias("known"), F.coalesce("least_id", "first_id").alias("component_id")
    )
    return prints.join(known, F.col("fingerprint") == F.col("known")).select("doc_id", "fingerprint", "component_id")


def simhash_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents, with fingerprints in hexadecimal."""
    found = near_duplicates(table(spark, folder, "documents"))
    return found.select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def one_of_each_group(docs: DataFrame, words: int = SHINGLE_WORDS, radius: int = MOST_BITS) -> DataFrame:
    """The rows, with all their columns, without near-duplicates: one row of each group stays.

    It is the one with the smallest ``doc_id``; rows without an id come last.
    """
    found = near_duplicates(docs.select(row_key().alias("doc_id"), "text"), words, radius)
    first = found.where("doc_id = component_id").select(F.col("doc_id").alias("_row_key")).distinct()
    return docs.withColumn("_row_key", row_key()).join(first, "_row_key", "left_semi").dropDuplicates(["_row_key"]).drop("_row_key")
