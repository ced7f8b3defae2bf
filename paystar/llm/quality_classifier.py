"""Text quality by supervised subword embeddings.

Every hashed word and character n-gram has a learned vector.  A document is the mean of its vectors;
a softmax over two classes turns it into the probability that the document is good.  Vectors and
output weights are trained together by stochastic gradient descent on a bounded sample of labelled
documents.  The output layer is linear, so for scoring each slot's vector is multiplied with it once
and documents only average single numbers.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystar.llm.frames import crc_fold, kept_rows, scored_rows, table
from paystar.llm.hashed_features import SLOTS, Example, examples, mean_value
from paystar.llm.text_arrays import decoded

#: Labelled documents to train on, at the most.
TRAINING_DOCUMENTS = 3_000
DIMENSIONS, PASSES, RATE = 8, 5, 0.5
#: Probability from which a document counts as good.
THRESHOLD = 0.7


@dataclass(frozen=True)
class QualityModel:
    """The log-odds of class 1 over class 0 that each slot adds, and those of a text without features."""

    odds: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability, for each text of a column, that it is good; a null counts as an empty text."""
        return 1 / (1 + np.exp(-(mean_value(decoded(texts), self.odds) + self.bias)))


def train(sample: Sequence[Example]) -> QualityModel:
    """Learn vectors and output weights, one document at a time, with a falling rate.

    The step of a document's vectors is divided by the squared length of its shares, so that its mean
    vector moves at the same pace whether it has ten features or ten thousand.
    """
    draw = np.random.default_rng(1)
    vectors = draw.uniform(-0.5, 0.5, (SLOTS, DIMENSIONS)) / DIMENSIONS
    output, bias = np.zeros((2, DIMENSIONS)), np.zeros(2)
    steps = PASSES * len(sample)
    order = (i for _ in range(PASSES) for i in draw.permutation(len(sample)))
    for step, i in enumerate(order):
        label, slots, shares = sample[i].label, sample[i].slots, sample[i].shares
        mean = shares @ vectors[slots]
        odds = np.exp((z := output @ mean + bias) - z.max())
        error = odds / odds.sum() - (np.arange(2) == label)
        rate = RATE * (1 - step / steps)
        if len(slots):
            vectors[slots] -= np.outer(rate / (shares @ shares) * shares, error @ output)
        output -= rate * np.outer(error, mean)
        bias -= 0.1 * rate * error
    return QualityModel(vectors @ (output[1] - output[0]), float(bias[1] - bias[0]))


def fit_quality(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> QualityModel:
    """Train on up to ``most`` documents that ``labels`` (``doc_id``, ``quality`` 0 or 1) covers.

    Rows with a null are left out.  Without labels every text gets the probability 0.5.
    """
    return train(examples(docs, labels.where("quality in (0, 1)"), "quality", most))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` (probability from 0 to 1) of every row; a null text counts as empty."""
    return scored_rows(docs, lambda texts: {"score": model.scores(texts)}, "score double")


def keep_good(docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD) -> DataFrame:
    """The rows, with all their columns, whose text scores ``threshold`` or more."""
    return kept_rows(docs, lambda texts: model.scores(texts) >= threshold)


def classify_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from the labels outside the held-out quarter."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    model = fit_quality(docs, labels.where(crc_fold("doc_id", 4) != 2))
    return score_quality(docs, model).select(
        "doc_id",
        F.coalesce(crc_fold("doc_id", 4) == 2, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
