"""Exact de-duplication of documents by a 128-bit hash of their content, checked byte by byte."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplytics.functions.workspace import materialize

WHITE_SPACE = r"[\x20\x09-\x0D]+"
ADDED = ["keep_id", "group_size", "kept", "text_sha256"]


def content_hash(content: Column) -> Column:
    """The 128-bit MD5 of a text, as bytes."""
    return F.unhex(F.md5(content))


def mark_duplicates(docs: DataFrame, hashed: Callable[[Column], Column] = content_hash) -> DataFrame:
    """Every row of ``docs`` (``doc_id``, ``text``, any others) with the document that stands for its content.

    Texts are equal when they are identical without spaces, tabs and line breaks; a null text counts as empty. Of
    equal texts the row with the most characters stays, then the smallest ``doc_id``, null ids last. Of rows
    that repeat both id and length, the first one read stays. Added columns: ``keep_id`` (the ``doc_id`` that
    stays), ``group_size``, ``kept`` and ``text_sha256`` of the compared content; they replace columns of the same name.

    Rows are counted by hash with partial counts in every task, so a very large group costs one row per task. Only
    texts whose hash repeats are compared with a text of their group; those that differ in spite of the equal
    hash form groups of their own.
    """
    content = F.regexp_replace(F.coalesce("text", F.lit("")), WHITE_SPACE, "")
    rows = docs.drop(*ADDED).withColumns(
        {
            "_key": hashed(content),
            "text_sha256": F.sha2(content, 256),
            "_order": F.struct(
                (-F.coalesce(F.length("text"), F.lit(0))).alias("shorter"),
                F.col("doc_id").isNull().alias("unnamed"),
                F.col("doc_id").alias("doc_id"),
            ),
            "_row": F.monotonically_increasing_id(),
        }
    )
    repeated = rows.groupBy("_key").agg(F.count("*").alias("_n"), F.min("_order").alias("_first")).filter("_n > 1")
    members = rows.select("_key", "text_sha256", "_order", "_row", content.alias("_content")).join(repeated, "_key")
    members = materialize(members)
    samples = members.filter("_order = _first").groupBy("_key").agg(F.min("_content").alias("_sample"))
    differs = F.when(F.col("_content") != F.col("_sample"), F.col("text_sha256"))
    groups = (
        members.join(samples, "_key")
        .groupBy("_key", differs.alias("_other"), "text_sha256", "_order")
        .agg(F.count("*").alias("_n"), F.min("_row").alias("_row"))
        .groupBy("_key", "_other", "text_sha256")
        .agg(F.sum("_n").alias("_size"), F.min(F.struct("_order", "_n", "_row")).alias("_best"))
        .drop("_other")
    )
    is_best = (F.col("_order") == F.col("_best._order")) & (
        (F.col("_best._n") == 1) | (F.col("_row") == F.col("_best._row"))
    )
    return (
        rows.join(groups, ["_key", "text_sha256"], "left")
        .withColumn("keep_id", F.when(F.col("_size").isNull(), F.col("doc_id")).otherwise(F.col("_best._order.doc_id")))
        .withColumn("group_size", F.coalesce("_size", F.lit(1)).cast("long"))
        .withColumn("kept", F.col("_size").isNull() | is_best)
        .select(*docs.drop(*ADDED).columns, *ADDED)
    )


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document the one that stays of its exact copies."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return mark_duplicates(docs).select("doc_id", *ADDED)
