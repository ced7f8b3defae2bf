"""Languages of a text as a mixture, from character trigrams.

Each word of a text comes from one of the learned languages.  Its likelihood in each of them is that of
its trigrams.  Expectation-maximisation finds the share of every language in the text, and the set of
languages is the one whose likelihood, less a penalty for each language, is highest.  So a text with
loan words stays monolingual and a truly mixed one reports its parts.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystar.llm.frames import crc_fold, sampled_of_each, scored_rows, table
from paystar.llm.hashed_features import SLOTS, gram_slots
from paystar.llm.text_arrays import CHUNK_CHARACTERS, TextChunk, cut, decoded

#: Labelled documents to learn each language from, at the most.
TRAINING_DOCUMENTS = 8_000
#: Share of the pooled trigrams in every language's own, so that none is impossible.
POOLED = 0.02
#: Gain in log-likelihood that each further language needs, for each unit of ln(words + 1) and for each word.
PENALTY, WORD_PENALTY = 3.0, 0.05
#: Rounds of expectation-maximisation.
ROUNDS = 12
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For every code point whether it is a letter, or a mark that belongs to one."""
    return np.array([unicodedata.category(chr(c))[0] in "LM" for c in range(0x110000)])


@lru_cache(maxsize=1)
def _marks() -> np.ndarray:
    """For every code point whether it is a combining mark."""
    return np.array([unicodedata.category(chr(c))[0] == "M" for c in range(0x110000)])


def _trigrams(chunk: TextChunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Slots of the trigrams around each letter; where each word begins among them; the text of each word.

    Words are runs of letters here; what stands between them counts as one space.
    """
    letter = _letters()[chunk.codes]
    real = chunk.per_text(letter & ~_marks()[chunk.codes])  # marks alone, as on emoji, are no language
    letter &= (real > 0)[chunk.text_of]
    at = np.flatnonzero(letter)
    padded = np.concatenate([[0x20], np.where(letter, chunk.codes, 0x20), [0x20]]).astype(np.uint32)
    first = np.flatnonzero(np.diff(at, prepend=-2) > 1)
    return gram_slots(padded, 3)[at], first, chunk.text_of[at[first]]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Trigram counts of each language in each batch."""
    for batch in batches:
        languages, texts = np.array(batch["lang"].to_pylist(), object), np.array(decoded(batch["text"]), object)
        for language in dict.fromkeys(languages):
            counts = np.zeros(SLOTS, np.int64)
            for chunk in cut([t.lower() for t in texts[languages == language]]):
                counts += np.bincount(_trigrams(chunk)[0], minlength=SLOTS)
            slots = np.flatnonzero(counts)
            yield pa.record_batch({"lang": [language] * len(slots), "slot": slots, "n": counts[slots]})


@dataclass(frozen=True)
class LanguageModel:
    """Log-probability of every trigram slot in each language."""

    languages: list[str]
    logs: np.ndarray

    def judge(self, column: pa.Array) -> dict[str, np.ndarray | list]:
        """Main language, its share, and all languages found, for each text of a column."""
        texts = [t.lower() for t in decoded(column)]
        # memory follows words times languages
        limit = max(1 << 12, CHUNK_CHARACTERS * 8 // max(8, len(self.languages)))
        shares = [self._shares(chunk) for chunk in cut(texts, limit)] if self.languages else []
        found = np.concatenate(shares) if shares else np.zeros((len(texts), 1))
        main = found.argmax(1)
        names = [
            [self.languages[i] for i in np.argsort(-row, kind="stable")[: np.count_nonzero(row)]] for row in found
        ]
        return {
            "lang_pred": [n[0] if n else UNKNOWN for n in names],
            "score": found[np.arange(len(found)), main],
            "languages": names,
        }

    def _shares(self, chunk: TextChunk) -> np.ndarray:
        """Share of each language in each text; zeros for a text without letters."""
        out = np.zeros((chunk.n, len(self.languages)))
        slots, first, of = _trigrams(chunk)
        if not len(first):
            return out
        words = np.stack([np.add.reduceat(logs[slots], first) for logs in self.logs], 1)
        texts, begin, n = np.unique(of, return_index=True, return_counts=True)
        out[texts] = _mixture(words, begin, n)
        return out


def _maximise(words: np.ndarray, begin: np.ndarray, n: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shares of the allowed languages in each text by expectation-maximisation, and the log-likelihood.

    ``words`` has the log-likelihood of each word in each language; text i has ``n[i]`` words from ``begin[i]`` on.
    """
    top = words.max(1)
    likely = np.exp(words - top[:, None])
    shares = allowed / allowed.sum(1, keepdims=True)
    for _ in range(ROUNDS):
        part = np.repeat(shares, n, axis=0) * likely
        part /= np.maximum(part.sum(1, keepdims=True), 1e-300)
        shares = np.add.reduceat(part, begin) / n[:, None]
    total = np.maximum((np.repeat(shares, n, axis=0) * likely).sum(1), 1e-300)
    return shares, np.add.reduceat(np.log(total) + top, begin)


def _mixture(words: np.ndarray, begin: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Shares of the languages in each text, over the set with the highest penalised likelihood."""
    alone = np.add.reduceat(words, begin)
    best, value = np.eye(words.shape[1])[alone.argmax(1)], alone.max(1)
    if words.shape[1] > 1:
        price = PENALTY * np.log(n + 1) + WORD_PENALTY * n
        shares, most = _maximise(words, begin, n, np.ones_like(best))
        rank = np.argsort(np.argsort(-shares, axis=1, kind="stable"), axis=1)
        for k in range(2, words.shape[1] + 1):
            # the likelihood with all languages bounds that of every set
            open_to = np.flatnonzero(most - (k - 1) * price > value)
            if not len(open_to):
                break
            rows = np.repeat(np.isin(np.arange(len(n)), open_to), n)
            m = n[open_to]
            found, likelihood = _maximise(words[rows], np.cumsum(m) - m, m, (rank[open_to] < k).astype(float))
            better = likelihood - (k - 1) * price[open_to] > value[open_to]
            at = open_to[better]
            best[at], value[at] = found[better], (likelihood - (k - 1) * price[open_to])[better]
    # one word of doubt, shared by all languages: a short text is less certain than a long one
    sure = (best * n[:, None] + 1 / best.shape[1]) / (n[:, None] + 1)
    return np.where(best > 0, sure, 0)


def fit_languages(docs: DataFrame, most: int = TRAINING_DOCUMENTS) -> LanguageModel:
    """Learn the trigrams of every ``lang`` from up to ``most`` of its rows in ``docs`` (``doc_id``, ``text``, ``lang``).

    Rows with a null are left out.  Without any row the model knows no language.
    """
    labelled = docs.select("doc_id", "text", "lang").dropna()
    texts = sampled_of_each(labelled, "lang", "doc_id", most)
    counts = texts.select("text", "lang").mapInArrow(_count, "lang string, slot long, n long")
    found = counts.groupBy("lang", "slot").agg(F.sum("n").alias("n")).toArrow()
    names = found["lang"].combine_chunks().dictionary_encode()
    languages = sorted(names.dictionary.to_pylist())
    place = np.array([languages.index(x) for x in names.dictionary.to_pylist()], int)
    table = np.zeros((len(languages), SLOTS))
    table[place[names.indices.to_numpy()], found["slot"].to_numpy()] = found["n"].to_numpy()
    pooled = (table.sum(0) + 1) / (table.sum() + SLOTS)
    own = table / np.maximum(table.sum(1, keepdims=True), 1)
    return LanguageModel(languages, np.log((1 - POOLED) * own + POOLED * pooled).astype(np.float32))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """One row per input row: ``doc_id``, ``lang_pred``, ``score`` and ``languages``.

    ``lang_pred`` is the language with the largest share, ``score`` that share (0 to 1, drawn in a little
    for short texts), ``languages`` all languages found, largest first.  A null text or one without letters
    has ``und``, 0 and no languages.
    """
    return scored_rows(docs, model.judge, "lang_pred string, score double, languages array<string>")


def identify_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the languages given outside the held-out fifth."""
    docs = table(spark, folder, "documents")
    model = fit_languages(docs.where(crc_fold("doc_id", 5) != 0))
    return identify_languages(docs, model).select(
        "doc_id", F.coalesce(crc_fold("doc_id", 5) == 0, F.lit(False)).alias("held_out"), "lang_pred", "score", "languages"
    )
