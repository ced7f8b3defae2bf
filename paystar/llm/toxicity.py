"""Abusive texts by a lexicon that also catches misspelt terms.

The lexicon is learned from labelled texts: words, and beginnings of words where a language inflects or
compounds them, that stand in far more different places in toxic texts than in clean ones.  All its
terms, each with one edit allowed, form one automaton that reads every word of a text.  The words
around a find tell abuse from quotation: a term in quotation marks or next to words such as "called"
or "insult" counts for less, one next to "you" for more.  What a text holds of such finds, in all and
for its length, gives its probability.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystar.llm.frames import crc_fold, portions, sampled, scored_rows, settled, table
from paystar.llm.lexicon_automaton import LexiconAutomaton, build_automaton, order_terms
from paystar.llm.text_arrays import TextChunk, cut, decoded

#: Labelled documents to learn from, at the most.
TRAINING_DOCUMENTS = 12_000
#: Terms of the lexicon at the most, and their lengths.
TERMS, LETTERS = 200, (4, 12)
#: Evidence (log-likelihood ratio), and times that a term must be more frequent in toxic texts, to be one.
EVIDENCE, RATIO = 30.0, 4.0
#: Words to each side that decide how a term is meant.
WINDOW = 5
#: Log-odds that a find is meant as abuse: at first, and for a neighbour of each kind.
PLAIN, ADDRESSED, REPORTED, QUOTED = 2.0, 1.0, -1.5, -3.0
#: Words that address somebody, and words that report or discuss an expression, in English, German, French and Spanish.
ADDRESSING = "you your yourself du dich dir ihr euch tu toi vous ton tú te ti usted ustedes"
REPORTING = (
    "said says say called calls call word words term terms wrote quote quoted insult insults insulting slur "
    "sagte nannte wort wörter beleidigung zitat dit appelé mot mots insulte citation dijo llamó palabra insulto cita"
)
#: Probability from which a text counts as toxic.
THRESHOLD = 0.5


@lru_cache(maxsize=1)
def _word_characters() -> np.ndarray:
    """For every code point whether it is a letter, a mark or a digit."""
    return np.array([unicodedata.category(chr(c))[0] in "LMN" for c in range(0x110000)])


@lru_cache(maxsize=2)
def _hashes(words: str) -> np.ndarray:
    return np.sort(TextChunk([words]).word_hashes)


@dataclass(frozen=True)
class Finds:
    """Finds in some texts: the text and number of each, the share of it that counts as abuse, and words a text."""

    text: np.ndarray
    find: np.ndarray
    abuse: np.ndarray
    n_words: np.ndarray


def find_terms(chunk: TextChunk, automaton: LexiconAutomaton) -> Finds:
    """Lexicon terms in lower-case texts, judged by the words around them."""
    inside = _word_characters()[chunk.codes]
    edge = np.diff(np.concatenate([[False], inside]).astype(np.int8))
    starts, ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    of = chunk.text_of[starts]
    found = automaton.read(chunk.codes, starts, ends)
    hits = np.flatnonzero(found)
    odds = np.full(len(hits), PLAIN)
    if len(hits):
        near = hits[:, None] + np.r_[-WINDOW:0, 1 : WINDOW + 1]
        there = (near >= 0) & (near < len(starts))
        near = np.clip(near, 0, len(starts) - 1)
        there &= of[near] == of[hits][:, None]
        words = chunk.span_hashes(starts[near], ends[near])
        odds += ADDRESSED * (there & np.isin(words, _hashes(ADDRESSING))).any(1)
        odds += REPORTED * (there & np.isin(words, _hashes(REPORTING))).any(1)
        odds += QUOTED * _quoted(chunk, starts, ends, hits, of)
    return Finds(of[hits], found[hits], 1 / (1 + np.exp(-odds)), np.bincount(of, minlength=chunk.n))


def _quoted(chunk: TextChunk, starts: np.ndarray, ends: np.ndarray, hits: np.ndarray, of: np.ndarray) -> np.ndarray:
    """Whether each hit stands in quotation marks that open in its line and close within the window."""
    marks = np.concatenate([[0], np.cumsum(np.isin(chunk.codes, [ord(c) for c in '"“”„«»']))])
    line = np.maximum.accumulate(np.where(chunk.codes == 10, np.arange(1, len(chunk.codes) + 1), 0))[starts[hits]]
    last = np.minimum(ends[np.minimum(hits + WINDOW, len(ends) - 1)], chunk.ends[of[hits]] - 1)
    before = marks[starts[hits]] - marks[line]
    return (before % 2 == 1) & (marks[np.minimum(last + 1, len(marks) - 1)] > marks[ends[hits]])


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, the weight of each find, and how a text's finds give its log-odds of being toxic."""

    terms: list[str]
    automaton: LexiconAutomaton
    weights: np.ndarray
    output: np.ndarray

    def judge(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Probability of each text of a column and its number of finds; a null counts as an empty text."""
        scores, finds = [np.zeros(0)], [np.zeros(0, np.int64)]
        for chunk in cut([t.lower() for t in decoded(texts)]):
            found = find_terms(chunk, self.automaton)
            weight = np.bincount(found.text, self.weights[found.find] * found.abuse, chunk.n)
            scores.append(1 / (1 + np.exp(-_evidence(weight, found.n_words) @ self.output)))
            finds.append(np.bincount(found.text, minlength=chunk.n))
        return {"score": np.concatenate(scores), "n_terms": np.concatenate(finds)}


def _evidence(weight: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    """What decides about a text: a constant, the weight of its finds, and that weight for each hundred words."""
    return np.stack([np.ones(len(weight)), np.log1p(weight), np.log1p(100 * weight / np.maximum(n_words, 1))], 1)


def learn_lexicon(texts: DataFrame) -> dict[str, float]:
    """Terms and their weights from ``text`` and ``toxic`` (0 or 1).

    A word counts once for each word that it follows, so repeated lines and copied texts, in which the same
    words always follow each other, add nothing.  Of terms that begin alike the one with most evidence stays.
    """
    words = texts.select("toxic", F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{M}\p{N}]+"), F.lit(0)).alias("_words"))
    pairs = words.select("toxic", F.explode(F.arrays_zip(F.col("_words").alias("word"), F.concat(F.array(F.lit("")), "_words").alias("after"))).alias("_pair"))
    places = pairs.select("toxic", "_pair.word", "_pair.after").where("word is not null").distinct()
    counts = settled(places.groupBy("word").agg(F.count_if(F.col("toxic") == 1).alias("t"), F.count_if(F.col("toxic") == 0).alias("c")))
    sums = counts.agg(F.sum("t"), F.sum("c")).first()
    if not all(sums):
        return {}
    all_t, all_c = map(int, sums)
    lengths = F.sequence(F.lit(LETTERS[0]), F.least(F.length("word"), F.lit(LETTERS[1])))
    begun = counts.where(F.length("word") >= LETTERS[0]).select(F.explode(lengths).alias("n"), "word", "t", "c")
    terms = begun.groupBy(F.expr("substring(word, 1, n)").alias("term")).agg(F.sum("t").alias("t"), F.sum("c").alias("c"))
    share = F.lit(all_t / (all_t + all_c))
    seen = F.col("t") + F.col("c")
    surprise = 2 * (
        F.col("t") * F.log(F.col("t") / (seen * share))
        + F.when(F.col("c") > 0, F.col("c") * F.log(F.col("c") / (seen * (1 - share)))).otherwise(0.0)
    )
    weight = F.log((F.col("t") + 0.5) / (all_t + 1)) - F.log((F.col("c") + 0.5) / (all_c + 1))
    rated = terms.where("t > 0").select("term", F.round(surprise, 6).alias("evidence"), weight.alias("weight"))
    best = rated.where((F.col("evidence") >= EVIDENCE) & (F.col("weight") >= float(np.log(RATIO)))).orderBy(
        F.desc("evidence"), F.desc(F.length("term")), "term"
    )
    chosen: dict[str, float] = {}
    for row in best.limit(20 * TERMS).collect():
        if len(chosen) < TERMS and not any(row.term.startswith(t) or t.startswith(row.term) for t in chosen):
            chosen[row.term] = row.weight
    return chosen


def _count(automaton: LexiconAutomaton):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each text its label, its words, and how often each find occurs, as abuse."""
        for batch in portions(batches):
            rows = []
            for text in decoded(batch["text"]):
                found = [find_terms(chunk, automaton) for chunk in cut([text.lower()])]
                totals = np.bincount(found[0].find, found[0].abuse) if found else np.zeros(0)
                at = np.flatnonzero(totals)
                rows.append((at.tolist(), totals[at].tolist(), int(found[0].n_words[0]) if found else 0))
            finds, abuse, n_words = zip(*rows) if rows else ((), (), ())
            made = [pa.array(finds, pa.list_(pa.int32())), pa.array(abuse, pa.list_(pa.float64())), pa.array(n_words, pa.int64())]
            yield pa.record_batch([batch["_key"], batch["toxic"], *made], names=["key", "toxic", "finds", "abuse", "n_words"])

    return run


def fit_toxicity(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """Learn from up to ``most`` documents that ``labels`` (``doc_id``, ``toxic`` 0 or 1) covers.

    Rows with a null are left out.  Without labels of both kinds every text gets the share of toxic ones, or 0.5.
    """
    rows = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("doc_id is not null and toxic in (0, 1)")
    chosen = F.broadcast(sampled(rows, "doc_id", most))  # of bounded size
    texts = settled(docs.select("doc_id", "text").join(chosen, "doc_id").select(F.xxhash64("doc_id", "text").alias("_key"), "text", "toxic"))
    lexicon = learn_lexicon(texts)
    terms = order_terms(lexicon)
    automaton = build_automaton(terms)
    counted = texts.mapInArrow(_count(automaton), "key long, toxic int, finds array<int>, abuse array<double>, n_words long")
    sample = sorted(counted.toLocalIterator())
    toxic = np.array([row.toxic for row in sample], float)
    weights = _find_weights([lexicon[t] for t in terms], sample, toxic)
    weight = np.array([weights[np.array(row.finds, int)] @ np.array(row.abuse) for row in sample])
    return ToxicityModel(terms, automaton, weights, _regression(_evidence(weight, np.array([row.n_words for row in sample])), toxic))


def _find_weights(exact: Sequence[float], sample: Sequence, toxic: np.ndarray) -> np.ndarray:
    """The weight of each find.

    A misspelt term weighs as much as the term itself until texts show that such spellings are ordinary
    words: one text's worth of the term's own evidence is added to what was seen of them.
    """
    n = len(exact)
    seen = np.zeros((2, 2 * n + 1))
    for row in sample:
        seen[row.toxic, row.finds] += 1
    texts = np.array([(toxic == 0).sum(), (toxic == 1).sum()]) + 1.0
    ratio = np.exp(np.array(exact, float))
    rates = (seen[:, 1 : n + 1] + np.stack([1 / (1 + ratio), ratio / (1 + ratio)])) / (texts / texts.sum())[:, None]
    prior = ratio * (texts[0] / texts[1])  # what the added evidence alone would give
    near = np.log(rates[1] / rates[0]) - np.log(prior) + np.log(ratio)
    return np.concatenate([[0.0], np.clip(near, 0, exact), exact])


def _regression(inputs: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression by Newton's method, held back a little so that they stay finite."""
    found = np.zeros(3)
    for _ in range(30 if len(toxic) else 0):
        p = 1 / (1 + np.exp(-np.clip(inputs @ found, -30, 30)))
        slope = inputs.T @ (p - toxic) + 0.1 * found
        found = found - np.linalg.solve((inputs * (p * (1 - p))[:, None]).T @ inputs + 0.1 * np.eye(3), slope)
    return found


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``score`` (probability from 0 to 1) and ``n_terms`` (finds) of every row; a null text counts as empty."""
    return scored_rows(docs, model.judge, "score double, n_terms long")


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside the held-out fifth."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    model = fit_toxicity(docs, labels.where(crc_fold("doc_id", 5) != 0))
    return score_toxicity(docs, model).select(
        "doc_id",
        F.coalesce(crc_fold("doc_id", 5) == 0, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
        "n_terms",
    )
