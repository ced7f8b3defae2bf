"""Passages in which a text repeats itself over and over, and the text without the repeats.

Texts are cut into words; a run is a stretch of words with a smallest period that no neighbouring word
extends.  All texts of a chunk are searched at once, each followed by a word of its own that ends its runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from paystar.llm.frames import portions
from paystar.llm.suffix_runs import find_runs
from paystar.llm.text_arrays import TextChunk, cut, utf8

#: Words in a run at the least; it also holds its period twice.
LEAST_WORDS = 12
RUNS = "array<struct<start: long, length: long, period: long>>"


def runs_of_texts(chunk: TextChunk, least: int = LEAST_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, start (word number in the text), length and period of every run in a chunk of texts, in this order."""
    _, words = np.unique(chunk.word_hashes, return_inverse=True)
    n_words = chunk.n_words
    ends = np.cumsum(n_words + 1) - 1  # the place of each text's closing word
    items = np.empty(len(words) + chunk.n, np.int64)
    items[np.arange(len(words)) + chunk.word_text] = words
    items[ends] = words.max(initial=-1) + 1 + np.arange(chunk.n)
    start, length, period = find_runs(items, least)
    text = np.searchsorted(ends, start)
    return text, start - (ends - n_words)[text], length, period


def without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by spaces, of each run only the first period; what another run drops stays dropped."""
    if runs:
        change = np.zeros(len(words) + 1, np.int64)
        for start, length, period in runs:
            change[start + period] += 1
            change[start + length] -= 1
        words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
    return b" ".join(words)


def collapse_runs(docs: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """``doc_id``, ``runs`` and ``collapsed`` of every row.

    ``runs`` lists start (word number from 0), length and period in words, by start, then period.  ``collapsed`` is the
    text without the repeats, its words joined by single spaces.  A null text has no words, like an empty one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            raw = utf8(batch["text"])
            found = []
            for chunk in cut([x.decode("utf-8", "replace") for x in raw]):
                runs: list[list[tuple[int, int, int]]] = [[] for _ in range(chunk.n)]
                for text, *one in zip(*(part.tolist() for part in runs_of_texts(chunk, least))):
                    runs[text].append(tuple(one))
                found += runs
            # bytes are split at ASCII white space only
            texts = [without_repeats(text.split(), runs) for text, runs in zip(raw, found)]
            listed = [[{"start": s, "length": n, "period": p} for s, n, p in runs] for runs in found]
            kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
            yield pa.record_batch(
                [batch["doc_id"], pa.array(listed, kind), pa.array(texts, pa.binary()).cast(pa.string())], names=["doc_id", "runs", "collapsed"]
            )

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {dict(docs.dtypes)['doc_id']}, runs {RUNS}, collapsed string")
