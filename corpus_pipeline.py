"""From raw documents to token ids for training, in five stages.

Low quality goes by the classifier, then by the quality rules; one document of each near-duplicate
group stays; sources are mixed to their target weights; the mix is encoded.  Each stage takes the
documents that the one before it kept and, but for the last, returns them with the same columns.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from paystar.llm.frames import table
from paystar.llm.mixing import mixed_texts
from paystar.llm.quality_classifier import fit_quality, keep_good
from paystar.llm.quality_rules import fit_rules, keep_by_rules
from paystar.llm.simhash import one_of_each_group
from paystar.llm.word_bpe import default_tokenizer, encode_texts
from paystar.session import ensure_checkpoint_dir


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, trained on the folder's labels, accepts."""
    return keep_good(docs, fit_quality(table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels")))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return keep_by_rules(docs, fit_rules(table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return one_of_each_group(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Whole documents, as often as the mix of sources takes them."""
    return mixed_texts(docs, whole=True)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    return encode_texts(docs, default_tokenizer()).select("doc_id", "n_tokens", "token_ids")


STAGES = [
    ("quality classifier", drop_low_quality),
    ("quality rules", apply_quality_rules),
    ("near-duplicates", drop_near_duplicates),
    ("source mix", mix_to_weights),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder, each to what the one before it has written."""
    folder = f"{ensure_checkpoint_dir(spark)}/corpus-{uuid4()}"
    docs = table(spark, sf_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
