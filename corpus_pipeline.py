"""A training corpus from raw documents: five stages, each written as Parquet and read again by the next.

Every stage takes the documents that the one before it kept and the folder of the other tables (``labels``,
``benchmark``). The first four return the columns of the documents, whatever these are called; the last one returns the mix to
train on. An empty table of documents passes through all stages. Null texts count as empty and are kept by the first four;
texts of any length are read as a whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplytics.functions.workspace import run_folder
from shoplytics.llm.decontamination import find_leaks
from shoplytics.llm.exact_dedup import mark_duplicates
from shoplytics.llm.mixing import mix_sources
from shoplytics.llm.ngram_join import ngram_components
from shoplytics.llm.toxicity import REJECT_FROM, fit_toxicity, score_toxicity


def _whole_rows(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text``, with the whole row as ``document``, so that no other column meets those of a stage."""
    return docs.select("doc_id", "text", F.struct("*").alias("document"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below the bound."""
    model = fit_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score_toxicity(_whole_rows(docs), model).filter(F.col("score") < REJECT_FROM).select("document.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with the same content."""
    return mark_duplicates(_whole_rows(docs)).filter("kept").select("document.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of similar texts.

    An id that several rows share is dropped only if none of them stands for its group; rows without an id stay.
    """
    stands = F.max((F.col("doc_id") == F.col("component_id")).cast("int"))
    dropped = ngram_components(docs).groupBy("doc_id").agg(stands.alias("stands")).filter("stands = 0")
    return docs.join(dropped.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def drop_leaked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text holds no benchmark item."""
    leaks = find_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")).select("text_md5").distinct()
    rows = _whole_rows(docs).withColumn("text_md5", F.unhex(F.md5("text")))
    return rows.join(leaks, "text_md5", "left_anti").select("document.*")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the mix takes: ``doc_id``, ``source``, ``size``, ``taken`` (words) and ``epochs``."""
    return mix_sources(docs.select("doc_id", "text", "source")).filter("taken > 0").select("doc_id", "source", "size", "taken", "epochs")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("decontamination", drop_leaked),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; the stages' tables stay in the shared checkpoint folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = run_folder(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{k}.parquet"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
