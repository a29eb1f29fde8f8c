"""Toxicity scores by weak supervision.

Words and word stems that mark toxic documents are learned from labelled rows. Together with a fixed list of insults and
some text patterns they form voters, which run on the labelled sample. A generative model estimates from the votes and
the labels, which count alike, how often each voter fires on toxic and on clean documents and how far voters repeat each
other; its posterior labels train a linear classifier on the learned words and stems, which scores every text.
Documents without a label teach nothing.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator, Set
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from shoplytics.functions.workspace import materialize
from shoplytics.llm.tables import is_held_out, labelled_texts

REJECT_FROM = 0.3
MOST_TERMS = 4096
INSULTS = ["clown", "disgusting", "idiot", "loser", "moron", "pathetic", "scum", "stupid", "trash", "worthless"]
# A term counts as a mark of toxic texts when chance alone would give about this many such terms.
CHANCE_TERMS = 20
STEM_LENGTHS = (4, 5, 6, 7)
HIT_LEVELS, SHARE_LEVELS = (2, 3, 5), (1, 3, 10)
LEVELS = [*(f"hits {n}" for n in HIT_LEVELS), *(f"share {n}" for n in SHARE_LEVELS)]
WORD_VOTERS, STEM_VOTERS, PATTERN_VOTERS = 8, 8, len(LEVELS) + 3
VOTERS = WORD_VOTERS + STEM_VOTERS + PATTERN_VOTERS

_WORD = re.compile(r"[^\W\d_]+")


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier: ``intercept`` plus the weight of every term that a text contains, as log-odds."""

    intercept: float
    weights: dict[str, float] = field(default_factory=dict)


def terms(text: str | None) -> set[str]:
    """The lower-case words of a text and their stems; a stem ends in ``*``."""
    words = set(_WORD.findall((text or "").lower()))
    return words.union(*({f"{w[:n]}*" for w in words if len(w) >= n} for n in STEM_LENGTHS))


def evidence(text: str | None, lexicon: Set[str]) -> set[str]:
    """What ``lexicon`` finds in a text: its terms, and how many and how large a share of the words they cover."""
    known = terms(text) & lexicon
    if not known:
        return known
    words = _WORD.findall(text.lower())
    hits = [w for w in words if w in known or any(f"{w[:n]}*" in known for n in STEM_LENGTHS)]
    many = {f"hits {n}" for n in HIT_LEVELS if len(hits) >= n}
    return known | many | {f"share {n}" for n in SHARE_LEVELS if 100 * len(hits) >= n * len(words)}


def votes(text: str | None, found: Set[str]) -> int:
    """Which voters call a text toxic, as a bit mask; ``found`` is its ``evidence``."""
    text, mask = text or "", 0
    for term in found - set(LEVELS):
        stem = term.endswith("*")
        group = zlib.crc32(term.encode()) % (STEM_VOTERS if stem else WORD_VOTERS)
        mask |= 1 << (group + WORD_VOTERS * stem)
    shouted = sum(map(str.isupper, text)) > sum(map(str.islower, text))
    patterns = [not found.isdisjoint(INSULTS), *(level in found for level in LEVELS), shouted, "!!" in text]
    return mask | sum(1 << (WORD_VOTERS + STEM_VOTERS + k) for k, fires in enumerate(patterns) if fires)


def posterior_labels(fired: np.ndarray, counts: np.ndarray, labelled: np.ndarray, rounds: int = 100) -> np.ndarray:
    """The probability that each vote pattern means a toxic document, by expectation maximisation.

    ``fired`` has a row of zeros and ones for each pattern, ``counts`` its documents. A voter's evidence is divided by
    one plus its correlations with the other voters within a class, so voters that repeat each other count once.
    ``labelled``, the documents of each pattern that are labelled toxic, counts as much as the votes and keeps the two
    classes apart where few voters fire.
    """
    posterior = (labelled + labelled.sum() / counts.sum()) / (counts + 1)
    for _ in range(rounds):
        toxic, clean = posterior * counts + labelled, (1 - posterior) * counts + counts - labelled
        if_toxic = (toxic @ fired + 0.5) / (toxic.sum() + 1)
        if_clean = (clean @ fired + 0.5) / (clean.sum() + 1)
        rest = fired - np.outer(posterior, if_toxic) - np.outer(1 - posterior, if_clean)
        covariance = (rest * counts[:, None]).T @ rest / counts.sum() + 1e-6 * np.eye(fired.shape[1])
        scale = np.sqrt(np.diag(covariance))
        repeated = np.clip(covariance / np.outer(scale, scale), 0, 1).sum(axis=1)
        evidence = fired * np.log(if_toxic / if_clean) + (1 - fired) * np.log((1 - if_toxic) / (1 - if_clean))
        prior = np.log((toxic.sum() + 0.5) / (clean.sum() + 0.5))
        before, posterior = posterior, 1 / (1 + np.exp(-np.clip(prior + evidence @ (1 / repeated), -30, 30)))
        if np.abs(posterior - before).max() < 1e-6:
            break
    return posterior


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on ``docs`` (``doc_id``, ``text``) with ``labels`` (``doc_id``, ``toxic``), without the held-out quarter.

    At most about 30,000 labelled rows and 4,096 terms are used. Without toxic rows to learn from, every text gets the
    same score, the smoothed share of toxic labels.
    """
    sample = materialize(labelled_texts(docs, labels, "toxic"))
    total, toxic = sample.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    base = ToxicityModel(float(np.log((toxic + 0.5) / (total - toxic + 0.5))) if total else -30.0)
    counted = materialize(
        sample.mapInPandas(_count_terms, "term string, toxic long, clean long")
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    )
    share, usual = F.col("toxic") / (F.col("toxic") + F.col("clean")), toxic / max(total, 1)
    surprise = F.col("toxic") * F.log(share / usual)
    surprise += F.when(F.col("clean") > 0, F.col("clean") * F.log((1 - share) / (1 - usual))).otherwise(0)
    marking = (
        counted.filter(share > 2 * usual)
        .withColumn("surprise", surprise)
        .filter(F.col("surprise") > np.log(max(counted.count(), 1) / CHANCE_TERMS))
        .orderBy(F.desc("surprise"), "term")
        .limit(MOST_TERMS)
    )
    lexicon = sorted({row.term for row in marking.collect()}.union(INSULTS))
    if not toxic:
        return base
    voted = sample.mapInPandas(_vote(frozenset(lexicon)), "terms array<string>, votes long, label double")
    voted = materialize(voted)
    patterns = voted.groupBy("votes").agg(F.count("*").alias("count"), F.sum("label").alias("labelled")).toPandas()
    fired = (patterns["votes"].to_numpy()[:, None] >> np.arange(VOTERS)) & 1
    patterns["toxic"] = posterior_labels(fired.astype(float), *patterns[["count", "labelled"]].to_numpy(float).T)
    posterior = docs.sparkSession.createDataFrame(patterns[["votes", "toxic"]])
    sides = [(1.0, F.col("toxic")), (0.0, 1 - F.col("toxic"))]
    sides = F.array(*[F.struct(F.lit(label).alias("label"), weight.alias("weight")) for label, weight in sides])
    soft = voted.join(F.broadcast(posterior), "votes").select("terms", F.explode(sides).alias("side"))
    vocabulary = [*lexicon, *LEVELS]
    encoder = CountVectorizerModel.from_vocabulary(vocabulary, inputCol="terms", outputCol="features")
    fitted = LogisticRegression(weightCol="weight", regParam=1e-4, standardization=False, maxIter=50).fit(
        encoder.transform(soft).select("features", "side.label", "side.weight")
    )
    return ToxicityModel(float(fitted.intercept), dict(zip(vocabulary, map(float, fitted.coefficients), strict=True)))


def _count_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        toxic, clean = Counter(), Counter()
        for text, label in zip(batch["text"], batch["label"], strict=True):
            (toxic if label > 0 else clean).update(terms(text))
        names = list(toxic | clean)
        yield pd.DataFrame({"term": names, "toxic": [toxic[t] for t in names], "clean": [clean[t] for t in names]})


def _vote(lexicon: frozenset[str]):
    def vote(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [evidence(text, lexicon) for text in batch["text"]]
            masks = [votes(text, f) for text, f in zip(batch["text"], found, strict=True)]
            yield pd.DataFrame({"terms": [sorted(f) for f in found], "votes": masks, "label": batch["label"]})

    return vote


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``score``, the probability that ``text`` is toxic; a null text counts as empty."""

    @F.pandas_udf(DoubleType())
    def score(texts: pd.Series) -> pd.Series:
        known = model.weights.keys()
        log_odds = [model.intercept + math.fsum(model.weights[t] for t in evidence(text, known)) for text in texts]
        return pd.Series(1 / (1 + np.exp(-np.clip(log_odds, -30, 30))), dtype=float)

    return docs.withColumn("score", score("text"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score and decision for every document, with the quarter held out from learning marked."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    model = fit_toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return score_toxicity(docs, model).select(
        "doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= REJECT_FROM).cast("int").alias("predicted")
    )
