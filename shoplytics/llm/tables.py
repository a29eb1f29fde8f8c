"""Joins and samples that several corpus jobs share."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplytics.functions.workspace import run_folder
from shoplytics.llm.shingles import mix, shingle_hashes, words_by_text

# Labelled rows that a classifier is fitted on at most, apart from the spread of the draw.
MOST_LABELLED = 30_000


def stored(df: DataFrame) -> DataFrame:
    """``df`` written as compressed Parquet to the shared checkpoint folder and read again."""
    path = run_folder(df.sparkSession, "stored")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_matching(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on equal ``keys``, where null equals null; the keys of ``left`` stay."""
    renamed = right.withColumnsRenamed({name: f"_right_{name}" for name in keys})
    matches = reduce(Column.__and__, [F.col(name).eqNullSafe(F.col(f"_right_{name}")) for name in keys])
    return left.join(renamed, matches, how).drop(*[f"_right_{name}" for name in keys])


def is_held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is in the quarter that no label is learned from: CRC-32 of its id as text, modulo 4, is 2."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, most: int = MOST_LABELLED) -> DataFrame:
    """``text`` and ``label`` (0.0 or 1.0) of a sample of labelled documents outside the held-out quarter.

    Of more than ``most`` labels a share is drawn by a hash of ``doc_id``, so the sample has a fixed bound, reaches every
    task by broadcast, and is the same on a rerun. Where labels of one document differ, the highest counts. Of copies
    and near copies one stays, so a text that repeats often teaches no more than another.
    """
    known = (
        labels.filter(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~is_held_out())
        .groupBy("doc_id")
        .agg(F.max(label).cast("double").alias("label"))
    )
    share = min(1.0, most / max(1, known.count()))
    drawn = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    texts = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("text", "label")
    texts = texts.mapInPandas(_add_sketch, "text string, label double, first long, second long")
    row = F.struct("text", "label", "first", "second")
    for sketch in ("first", "second"):
        texts = texts.groupBy(sketch).agg(F.min_by(row, F.xxhash64("text")).alias("row")).select("row.*")
    return texts.select("text", "label")


def _add_sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Two MinHash values of a text's shingles; near copies mostly share at least one of the two."""
    for batch in batches:
        sets = [shingle_hashes(words) for words in words_by_text(batch["text"].tolist())]
        for name, seed in (("first", 1), ("second", 2)):
            lowest = [mix(s ^ np.uint64(seed)).min(initial=np.uint64(2**64 - 1)) for s in sets]
            batch[name] = np.array(lowest, np.uint64).view(np.int64)
        yield batch
