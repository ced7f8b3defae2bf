"""Words and character n-grams of whole texts, hashed into a fixed number of slots.

The models that judge texts learn one value or vector for each slot.  A feature's weight in a text is
its share of all features there, so long and short texts are judged alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystar.llm.frames import sampled
from paystar.llm.text_arrays import TextChunk, cut, decoded

SLOT_BITS = 16
SLOTS = 1 << SLOT_BITS
#: Lengths of the character n-grams.
GRAMS = (3, 4)

_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F, 0x165667B1], np.uint32)


def gram_slots(codes: np.ndarray, n: int) -> np.ndarray:
    """The slot of the n-gram that begins at each character, but for the last n - 1 characters."""
    last = len(codes) - n + 1
    h = np.full(max(0, last), n, np.uint32)
    for i in range(n):
        h += codes[i : last + i] * _FACTORS[i]
    return ((h ^ (h >> np.uint32(15))) * np.uint32(0x2C1B3C6D)) >> np.uint32(32 - SLOT_BITS)


def features(chunk: TextChunk) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Slots of the words, of neighbouring words, and of the n-grams of each length, each with the text that holds it.

    Two neighbours are hashed by the exclusive-or of their hashes, so a word that follows itself always
    falls into slot 0, whatever the word.
    """
    shift, words, of = np.uint64(64 - SLOT_BITS), chunk.word_hashes, chunk.word_text
    yield (words >> shift).astype(np.uint32), of
    inside = of[1:] == of[:-1]
    yield ((words[1:] ^ words[:-1]) >> shift).astype(np.uint32)[inside], of[1:][inside]
    for n in GRAMS:
        if len(chunk.codes) >= n:
            of = chunk.text_of[: len(chunk.codes) - n + 1]
            inside = of == chunk.text_of[n - 1 :]
            yield gram_slots(chunk.codes, n)[inside], of[inside]


def mean_value(texts: list[str], values: np.ndarray) -> np.ndarray:
    """For each text, the mean over its features of ``values``, which has one number a slot; 0 without features."""
    found = []
    for chunk in cut(texts):
        total, count = np.zeros(chunk.n), np.zeros(chunk.n, np.int64)
        for slots, of in features(chunk):
            total += np.bincount(of, values[slots], chunk.n)
            count += np.bincount(of, minlength=chunk.n)
        found.append(total / np.maximum(count, 1))
    return np.concatenate(found) if found else np.zeros(0)


@dataclass(frozen=True)
class Example:
    """A labelled text: the slots that occur and their shares of all its features."""

    label: int
    slots: np.ndarray
    shares: np.ndarray


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text in decoded(batch["text"]):
            found = [slots for chunk in cut([text]) for slots, _ in features(chunk)]
            slots, counts = np.unique(np.concatenate(found or [np.zeros(0, np.uint32)]), return_counts=True)
            shares = counts / max(1, counts.sum())
            rows.append((slots.astype("<u2").tobytes(), shares.astype("<f4").tobytes()))
        slots, shares = zip(*rows) if rows else ((), ())
        made = [pa.array(slots, pa.binary()), pa.array(shares, pa.binary())]
        yield pa.record_batch([batch["_key"], batch["_label"], *made], names=["key", "label", "slots", "shares"])


def examples(docs: DataFrame, labels: DataFrame, label: str, most: int) -> list[Example]:
    """About ``most`` labelled texts at the most, drawn by a hash of ``doc_id``, in the order of that hash.

    Features are counted where the texts are; only the sample's counts are gathered.  Labels without
    an id or a value are left out.
    """
    rows = labels.select("doc_id", F.col(label).cast("int").alias("_label")).dropna()
    chosen = F.broadcast(sampled(rows, "doc_id", most))  # of bounded size
    texts = docs.select("doc_id", "text").join(chosen, "doc_id").select(F.xxhash64("doc_id").alias("_key"), "text", "_label")
    found = texts.mapInArrow(_count, "key long, label int, slots binary, shares binary").toLocalIterator()
    return [
        Example(label, np.frombuffer(slots, "<u2"), np.frombuffer(shares, "<f4"))
        for _, label, slots, shares in sorted(tuple(map(_plain, row)) for row in found)
    ]


def _plain(value):
    return bytes(value) if isinstance(value, bytearray) else value
