"""Mix sources to target weights, counted in words.

Every document gets a hash-random key.  Within its source, documents are sorted by that key over
ranges of the key space, distributed prefix sums count the words that come before each document,
and the source is cut where its budget ends.  A budget above the source's size repeats the source
in whole epochs first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paystar.llm.frames import row_key, running_totals, settled, table

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
#: The places where a word follows white space.
WORD_BEGINS = r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])"
#: Weights of the sources in code-point order, repeating; nulls come last.
SOURCE_WEIGHTS = (3.0, 1.0, 2.0)
#: The mix has this many times the words of the corpus.
MIX_SHARE = 1.5
#: No source is repeated more often than this.
MOST_EPOCHS = 2.0


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most_epochs: float) -> DataFrame:
    """Share the words of the mix among sources by weight, with no target above its source's cap.

    ``sizes`` has ``source`` and ``source_size``, one row per source.  What a capped source cannot
    take goes to the others by weight.  In the order of cap over weight, what the sources before one
    leave, for each unit of weight from it on, rises while sources are capped and falls afterwards,
    so its highest value is the share that the uncapped sources get.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = ((F.row_number().over(in_order) - 1) % len(weights)).cast("int")
    weighted = sizes.withColumn("_weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1)).withColumn(
        "_cap", F.col("source_size") * F.lit(most_epochs)
    )
    filling = Window.orderBy(F.col("_cap") / F.col("_weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) * F.lit(share) - F.coalesce(F.sum("_cap").over(before), F.lit(0.0))
    level = left / F.sum("_weight").over(filling.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    levels = weighted.withColumn("_level", level)
    shared = F.max("_level").over(everything)
    return levels.select(
        "source",
        "source_size",
        F.least("_cap", F.col("_weight") * shared).alias("target"),
    )


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = SOURCE_WEIGHTS,
    share: float = MIX_SHARE,
    most_epochs: float = MOST_EPOCHS,
) -> DataFrame:
    """Say how many words of every document the mix takes.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; other columns are ignored.  Returns one row
    per input row: ``doc_id``, ``size`` (words; 0 for a null text), ``source``, ``source_size``,
    ``target`` (of its source) and ``taken`` (words, repeats counted).  The words taken from a source
    are its target rounded down; one document of each source may be taken in part.  A null source is
    a source of its own.  Repeated rows count as often as they occur.  Reruns give the same mix.
    """
    words = F.regexp_count("text", F.lit(WORD))
    sized = settled(docs.select("doc_id", "source", F.coalesce(words, F.lit(0)).cast("long").alias("size")))
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = settled(source_targets(sizes, weights, share, most_epochs))
    order = F.xxhash64("doc_id", "size")
    ahead = running_totals(sized, "source", order, ["doc_id", "size"], F.col("size"), sized.count())
    budget = F.floor("target")
    epochs = F.coalesce(F.floor(F.try_divide(budget, F.col("source_size"))), F.lit(0))
    rest = budget - epochs * F.col("source_size") - F.col("before")
    taken = epochs * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest))
    of = targets.withColumnRenamed("source", "_source")
    return ahead.join(of, F.col("source").eqNullSafe(F.col("_source")), "left").select(
        "doc_id", "size", "source", "source_size", "target", taken.cast("long").alias("taken")
    )


def mixed_texts(docs: DataFrame, whole: bool = False, **settings) -> DataFrame:
    """The documents of the mix, with all their columns: as often as the mix takes them.

    ``settings`` are those of :func:`mix_sources`.  Documents that the mix doesn't take, among them those
    without words, are left out.  Where a source's budget ends inside a document, its last copy has only
    the words up to there; a column ``n_chars``, if there is one, follows.  With ``whole`` that copy is whole
    or left out, whichever comes nearer to the budget.
    """
    keyed = docs.withColumn("_row_key", F.struct(row_key(), "source"))
    mixed = mix_sources(keyed.select(F.col("_row_key").alias("doc_id"), "text", "source"), **settings)
    # equal rows are interchangeable, so what they take together is dealt out again
    words = mixed.where("taken > 0").groupBy(F.col("doc_id").alias("_row_key")).agg(F.sum("taken").alias("_words"), F.first("size").alias("_size"))
    taken = keyed.join(words, "_row_key").dropDuplicates(["_row_key"])
    times = F.col("_words") / F.col("_size")
    if whole:
        repeated = taken.withColumn("_times", F.round(times).cast("int")).where("_times > 0")
        return repeated.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_times"))).select(*(f"`{c}`" for c in docs.columns))
    copies = taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.ceil(times))))
    left = F.col("_words") - (F.col("_copy") - 1) * F.col("_size")
    pieces = F.split("text", WORD_BEGINS)  # each word with the white space after it
    ahead = F.when(F.col("text").rlike(r"^[\x20\x09-\x0D]"), 1).otherwise(0)
    cut = F.array_join(F.slice(pieces, F.lit(1), (left + ahead).cast("int")), "")
    changed = {"text": F.when(left < F.col("_size"), cut).otherwise(F.col("text"))}
    if "n_chars" in docs.columns:
        length = F.length(changed["text"]).cast(dict(docs.dtypes)["n_chars"])
        changed["n_chars"] = F.when(left < F.col("_size"), length).otherwise(F.col("n_chars"))
    return copies.withColumns(changed).select(*(f"`{c}`" for c in docs.columns))


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes from each document."""
    mixed = mix_sources(table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source")
