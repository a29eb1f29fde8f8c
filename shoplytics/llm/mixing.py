"""Mixing sources to target weights by weighted sampling without replacement (Efraimidis and Spirakis).

Every document draws an exponential key divided by its quality weight; documents in key order are a weighted sample
of any size. A source whose target exceeds its size gives complete epochs first, and its sample fills the rest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplytics.functions.workspace import materialize
from shoplytics.llm.tables import join_matching

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
BUDGET_PERCENT = 150
MOST_EPOCHS = 2
# Ranges of keys that a source is dealt into, so that no task sorts a whole source.
KEY_RANGES = 4096


def quality_weight(text: Column) -> Column:
    """1 for plain prose, towards 0.1 the more of a text's characters are marks instead of letters and spaces."""
    marks = F.length(text) - F.length(F.translate(text, "|*#$%&!=<>{}[]\\^~_@", ""))
    return F.greatest(F.lit(0.1), 1 - 5 * F.coalesce(marks / F.greatest(F.length(text), F.lit(1)), F.lit(0)))


def source_targets(sizes: DataFrame, weights: Sequence[float], budget_percent: float, most_epochs: float) -> DataFrame:
    """``sizes`` (one row per ``source`` with its ``source_size``) with each source's ``target``.

    The weights go to the sources by code point, null last, and repeat. Where a share of the budget exceeds
    ``most_epochs`` times the source's size it stops there, and the excess is shared by weight among the others. That
    leaves every other source at one level of words per weight, found from running sums over the sources
    in the order in which they fill up.
    """
    everything = Window.partitionBy()
    by_name = everything.orderBy(F.col("source").asc_nulls_last())
    filling = everything.orderBy("_full_at", F.col("source").asc_nulls_last())
    place = (F.row_number().over(by_name) - 1) % len(weights)
    level = (F.col("_budget") - F.sum("_most").over(filling) + F.col("_most")) / (
        F.sum("_weight").over(everything) - F.sum("_weight").over(filling) + F.col("_weight")
    )
    return (
        sizes.withColumn("_weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), place))
        .withColumn("_most", F.col("source_size") * F.lit(float(most_epochs)))
        .withColumn("_full_at", F.col("_most") / F.col("_weight"))
        .withColumn("_budget", F.sum("source_size").over(everything) * F.lit(budget_percent / 100))
        .withColumn("_level", level)
        .withColumn("_open", F.when(F.col("_level") <= F.col("_full_at"), F.struct("_full_at", "_level")))
        .withColumn("_level", F.min("_open").over(everything)["_level"])
        .withColumn("target", F.least("_most", F.col("_level") * F.col("_weight")))
        .select("source", "source_size", "target")
    )


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    budget_percent: float = BUDGET_PERCENT,
    most_epochs: int = MOST_EPOCHS,
    seed: int = 17,
) -> DataFrame:
    """How many words of every document (``doc_id``, ``text``, ``source``) a mix of all sources takes.

    One row per row of ``docs``: ``doc_id``, ``size`` (its words; 0 for a null text), ``source_size``, ``target`` (of its
    source), ``taken`` (words taken, repeats counted), ``source`` and ``epochs`` (whole passes over the source). The
    document at the edge of a budget gives only its first words, so each source meets its target to the word.
    Draws depend on ``doc_id`` and ``seed`` alone, so a rerun takes the same. Null sources are a source of their own.
    """
    draw = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    key = -F.log(draw) / quality_weight(F.coalesce("text", F.lit("")))
    sized = materialize(
        docs.select(
            "doc_id",
            "source",
            F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
            key.alias("_key"),
        ).withColumn("_range", F.floor(KEY_RANGES * F.col("_key") / (1 + F.col("_key"))))
    )
    ranges = sized.groupBy("source", "_range").agg(F.sum("size").alias("_words"))
    targets = source_targets(
        ranges.groupBy("source").agg(F.sum("_words").alias("source_size")), weights, budget_percent, most_epochs
    )
    earlier = Window.partitionBy("source").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumn("_before", F.coalesce(F.sum("_words").over(earlier), F.lit(0)))
    ranges = join_matching(ranges, targets, ["source"]).drop("_words")
    ahead = Window.partitionBy("source", "_range").orderBy("_key", "doc_id", "size")
    ahead = ahead.rowsBetween(Window.unboundedPreceding, -1)
    ordered = sized.withColumn("_ahead", F.coalesce(F.sum("size").over(ahead), F.lit(0)))
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    rest = F.round(F.col("target") - F.col("epochs") * F.col("source_size")) - F.col("_before") - F.col("_ahead")
    taken = F.col("epochs") * F.col("size") + F.greatest(F.lit(0), F.least("size", rest))
    return (
        join_matching(ordered, ranges, ["source", "_range"])
        .withColumn("epochs", epochs.cast("int"))
        .select("doc_id", "size", "source_size", "target", taken.cast("long").alias("taken"), "source", "epochs")
    )


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix of all documents: sources weighted 5, 2, 1 in turn, 150% of all words, no source above two epochs."""
    return mix_sources(spark.read.parquet(f"{data_dir}/documents.parquet"))
