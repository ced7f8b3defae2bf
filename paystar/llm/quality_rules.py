"""Quality rules: exact counts on the words and lines of a text, and a calibrated logistic regression.

The counts reject texts that are too short or repeat themselves.  The verdict on all others comes from
a logistic regression over hashed words and character n-grams.  It is trained on labelled rows, its
outputs are calibrated on rows kept apart from training, and texts are scored in Arrow batches against
a fixed threshold.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from paystar.llm.frames import kept_rows, scored_rows, table
from paystar.llm.hashed_features import SLOTS, Example, examples, mean_value
from paystar.llm.text_arrays import TextChunk, cut, decoded, mix

#: Labelled rows to train and calibrate on, at the most.
TRAINING_DOCUMENTS = 3_000
PASSES, RATE = 5, 0.5
#: Calibrated probability of good quality from which a text is kept.
THRESHOLD = 0.5

#: Characters that are rare in prose and common in markup, tables and junk.
SYMBOLS = "#*$%&|<>"
LEAST_WORDS = 10
#: Words of a window, and the percentage of words in repeated windows that is still accepted.
WINDOW, MOST_REPEATED = 5, 20

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _found_again(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places whose key also occurs elsewhere, and those of them that aren't the first."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    later = np.concatenate([[False], same])
    any_other = later | np.concatenate([same, [False]])
    return order[any_other[: len(order)]], order[later[: len(order)]]


def _counts(chunk: TextChunk) -> list[np.ndarray]:
    symbols = np.isin(chunk.codes, np.array(list(map(ord, SYMBOLS)), np.uint32))

    line_ends = np.flatnonzero(chunk.codes == 10)
    line_starts = np.concatenate([[0], line_ends[:-1] + 1])
    has_word = np.diff(np.searchsorted(chunk.word_starts, np.concatenate([line_starts, [len(chunk.codes)]]))) > 0
    line_starts, line_ends = line_starts[has_word], line_ends[has_word]
    of = chunk.text_of[line_starts]
    _, later = _found_again(mix(chunk.span_hashes(line_starts, line_ends) + mix(of.astype(np.uint64) + np.uint64(1))))

    words = chunk.word_hashes
    repeated = np.zeros(len(words) + 1, np.int64)
    if (last := len(words) - WINDOW + 1) > 0:
        h = mix(chunk.word_text[:last].astype(np.uint64) + np.uint64(1))
        for i in range(WINDOW):
            h = mix(h + words[i : last + i])
        whole = np.flatnonzero(chunk.word_text[:last] == chunk.word_text[WINDOW - 1 :])
        again = whole[_found_again(h[whole])[0]]
        repeated[again] += 1
        repeated[again + WINDOW] -= 1
    inside = np.cumsum(repeated[:-1]) > 0
    return [
        chunk.n_words,
        chunk.per_text(chunk.in_word),
        chunk.per_text(symbols),
        np.bincount(of[later], minlength=chunk.n),
        np.bincount(chunk.word_text[inside], minlength=chunk.n),
    ]


def text_counts(texts: list[str]) -> dict[str, np.ndarray]:
    """For each text: words, characters in words, symbols, lines (with a word) equal to an earlier one, and
    words in windows of five words that occur twice or more."""
    found = [_counts(chunk) for chunk in cut(texts)] or [[np.zeros(0, np.int64)] * len(COUNTS)]
    return {name: np.concatenate(values) for name, values in zip(COUNTS, zip(*found))}


@dataclass(frozen=True)
class RuleModel:
    """Weights of the regression by slot, and the line that turns its output into calibrated log-odds."""

    weights: np.ndarray
    slope: float
    offset: float

    def judge(self, column: pa.Array) -> dict[str, np.ndarray]:
        """Counts, probability and verdicts for each text of a column; a null has no words."""
        texts = decoded(column)
        found = text_counts(texts)
        failed = (found["n_words"] < LEAST_WORDS) | (100 * found["n_repeat_words"] > MOST_REPEATED * found["n_words"])
        odds = self.slope * mean_value(texts, self.weights) + self.offset
        found["base_failed"], found["probability"] = failed, 1 / (1 + np.exp(-odds))
        return found | {"kept": ~failed & (found["probability"] >= THRESHOLD)}


def _regress(sample: Sequence[Example]) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic regression, by stochastic gradient descent."""
    draw, weights, bias = np.random.default_rng(2), np.zeros(SLOTS), 0.0
    steps = PASSES * len(sample)
    for step, i in enumerate(i for _ in range(PASSES) for i in draw.permutation(len(sample))):
        x = sample[i]
        error = 1 / (1 + np.exp(-(x.shares @ weights[x.slots] + bias))) - x.label
        rate = RATE * (1 - step / steps) * error
        if len(x.slots):
            weights[x.slots] -= rate / (x.shares @ x.shares) * x.shares
        bias -= 0.1 * rate
    return weights, bias


def _calibrate(outputs: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the log-odds that fit the labels best, by Newton's method on scaled outputs.

    Labels are drawn in slightly from 0 and 1 by the number of rows of each class, which keeps both finite
    where the outputs separate the classes.
    """
    good, bad = labels.sum(), (1 - labels).sum()
    goal = np.where(labels == 1, (good + 1) / (good + 2), 1 / (bad + 2))
    middle, spread = outputs.mean(), outputs.std() or 1.0
    design, line = np.stack([(outputs - middle) / spread, np.ones(len(outputs))], 1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ line, -30, 30)))
        bend = design.T @ (design * (p * (1 - p))[:, None]) + 1e-6 * np.eye(2)
        line = line - np.clip(np.linalg.solve(bend, design.T @ (p - goal)), -2, 2)
    return float(line[0] / spread), float(line[1] - line[0] * middle / spread)


def train(sample: Sequence[Example]) -> RuleModel:
    """Train on three quarters of the sample and calibrate on the rest."""
    apart = [x for i, x in enumerate(sample) if i % 4 == 0]
    weights, bias = _regress([x for i, x in enumerate(sample) if i % 4])
    outputs = np.array([x.shares @ weights[x.slots] + bias for x in apart])
    slope, offset = _calibrate(outputs, np.array([x.label for x in apart])) if apart else (1.0, 0.0)
    return RuleModel(weights, slope, slope * bias + offset)


def fit_rules(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> RuleModel:
    """Train on up to ``most`` rows that ``labels`` (``doc_id``, ``quality`` 0 or 1) covers.

    Rows with a null are left out.  Without labels every text has the probability 0.5, which is kept.
    """
    return train(examples(docs, labels.where("quality in (0, 1)"), "quality", most))


def apply_rules(docs: DataFrame, model: RuleModel) -> DataFrame:
    """One row per input row: ``doc_id``, the counts, ``base_failed``, ``kept`` and ``probability``.

    ``base_failed``: fewer than ten words, or over a fifth of the words in repeated windows.  ``kept``:
    not ``base_failed``, and the calibrated probability of good quality reaches the threshold.
    """
    made = ", ".join(f"{c} long" for c in COUNTS) + ", base_failed boolean, kept boolean, probability double"
    return scored_rows(docs, model.judge, made)


def keep_by_rules(docs: DataFrame, model: RuleModel) -> DataFrame:
    """The rows, with all their columns, that the rules keep."""
    return kept_rows(docs, lambda texts: model.judge(texts)["kept"])


def rule_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of every document."""
    docs = table(spark, folder, "documents")
    return apply_rules(docs, fit_rules(docs, table(spark, folder, "labels")))
