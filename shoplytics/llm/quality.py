"""Document quality from the text and from the site it comes from, by hierarchical empirical Bayes.

A linear classifier on the looks of a text gives each document a probability of being good. The mean of these over a site
and over a section of it (a path, a directory) says what to expect there; sites with few documents are shrunk
towards the mean of all, sections towards their site. How strongly follows from how much sites and sections differ.
The posterior combines the document's own evidence with the expectation from the other documents of its section.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from shoplytics.functions.workspace import materialize
from shoplytics.llm.tables import join_matching, labelled_texts

KEEP_FROM = 0.5
LOOKS = 8


@F.pandas_udf(ArrayType(DoubleType()))
def looks(texts: pd.Series) -> pd.Series:
    """Numbers that tell prose from junk: letters, capitals, digits, marks, repeats, word length, lines, text length."""
    return texts.map(_looks, na_action=None)


def _looks(text: str | None) -> list[float]:
    text = text or ""
    words = text.split()
    if not words:
        return [0.0] * LOOKS
    counts = np.bincount(np.frombuffer(text.encode("utf-8", "replace"), np.uint8), minlength=256)
    size = counts.sum()
    capitals, digits = counts[65:91].sum(), counts[48:58].sum()
    letters = counts[97:123].sum() + counts[128:].sum() + capitals
    marks = counts[33:48].sum() + counts[58:65].sum() + counts[91:97].sum() + counts[123:127].sum()
    commonest = Counter(words).most_common(1)[0][1] if len(words) > 1 else 0
    repeats = sum(a == b for a, b in zip(words, words[1:], strict=False))
    shares = [letters / size, capitals / size, digits / size, marks / size, repeats / len(words), commonest / len(words)]
    return [*map(float, shares), min(size / len(words), 40) / 10, float(np.log10(size))]


def score_quality(docs: DataFrame, labels: DataFrame, site: Column, section: Column) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): ``doc_id``, ``score`` (0 to 1, higher is better), ``keep``,
    ``text_score`` (from the text alone), ``site_rate`` and ``section_rate`` (good documents expected there).

    ``site`` and ``section`` name where a document comes from; nulls are a site or section of their own. ``labels``
    (``doc_id``, ``quality`` 0 or 1) fit the text classifier, on at most about 30,000 rows. Without labels of both
    kinds each text scores the smoothed share of good labels. A null text counts as empty.
    """
    sample = materialize(labelled_texts(docs, labels, "quality"))
    total, good = sample.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if 0 < good < total:
        features = sample.select(array_to_vector(looks("text")).alias("features"), "label")
        model = LogisticRegression(regParam=1e-3, maxIter=50).fit(features)
        weights, intercept = model.coefficients.toArray().tolist(), float(model.intercept)
    else:
        weights, intercept = [0.0] * LOOKS, float(np.log((good + 0.5) / (total - good + 0.5)))
    products = F.zip_with("_looks", F.lit(weights), lambda x, w: x * w)
    log_odds = F.aggregate(products, F.lit(intercept), lambda a, b: a + b)
    scored = materialize(
        docs.select("doc_id", site.alias("site"), section.alias("section"), looks("text").alias("_looks"))
        .withColumn("text_score", 1 / (1 + F.exp(-log_odds)))
        .drop("_looks")
    )
    sections = scored.groupBy("site", "section").agg(F.count("*").alias("n"), F.sum("text_score").alias("good"))
    sites = sections.groupBy("site").agg(F.sum("n").alias("site_n"), F.sum("good").alias("site_good"))
    n, good = sites.agg(F.coalesce(F.sum("site_n"), F.lit(0)), F.coalesce(F.sum("site_good"), F.lit(0.0))).first()
    mean = min(max(good / n, 1e-3), 1 - 1e-3) if n else 0.5
    strength = _strength(sites, F.lit(mean), "site_n", "site_good")
    sites = sites.withColumn("site_rate", (strength * mean + F.col("site_good")) / (strength + F.col("site_n")))
    sections = materialize(join_matching(sections, sites, ["site"]))
    strength = _strength(sections, F.col("site_rate"), "n", "good")
    others = (strength * F.col("site_rate") + F.col("good") - F.col("text_score")) / (strength + F.col("n") - 1)
    rate = F.least(F.greatest("section_rate", F.lit(1e-3)), F.lit(1 - 1e-3))
    own = F.least(F.greatest("text_score", F.lit(1e-6)), F.lit(1 - 1e-6))
    posterior = F.log(own / (1 - own)) - float(np.log(mean / (1 - mean))) + F.log(rate / (1 - rate))
    return (
        join_matching(scored, sections.select("site", "section", "n", "good", "site_rate"), ["site", "section"])
        .withColumn("section_rate", others)
        .withColumn("score", 1 / (1 + F.exp(-posterior)))
        .withColumn("keep", F.col("score") >= KEEP_FROM)
        .select("doc_id", "score", "keep", "text_score", "site_rate", "section_rate")
    )


def _strength(groups: DataFrame, expected: Column, n: str, good: str) -> float:
    """How many documents the expectation for a group weighs as, by the method of moments for a beta prior.

    ``groups`` whose rates spread no more than chance explains get a heavy prior, very different ones a light one.
    """
    chance = expected * (1 - expected)
    spread = F.sum(F.col(n) * (F.col(good) / F.col(n) - expected) ** 2)
    found, by_chance, number, documents = groups.agg(
        spread, F.sum(chance), F.count("*"), F.sum(n)
    ).first()
    if not number or found <= by_chance:
        return 1000.0
    between = (found - by_chance) / max(documents - number, 1)
    return float(min(max(by_chance / number / between - 1, 1.0), 1000.0))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; its source is the site, and the languages of a source are its sections."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return score_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet"), F.col("source"), F.col("lang"))
