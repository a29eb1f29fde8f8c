"""Toxicity scores: accuracy on held-out documents, the label model on known voters, and odd rows."""

import os

import numpy as np
from pyspark.sql import functions as F

from shoplytics.llm.toxicity import VOTERS, document_toxicity, fit_toxicity, posterior_labels, score_toxicity


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").filter("toxic is not null")
    out = document_toxicity(spark, folder)
    assert out.columns == ["doc_id", "held_out", "score", "predicted"]
    assert out.count() == spark.read.parquet(f"{folder}/documents.parquet").count()
    held = out.filter("held_out").join(labels, "doc_id")
    hits, found, toxic = held.agg(
        F.sum(F.col("predicted") * F.col("toxic")), F.sum("predicted"), F.sum("toxic")
    ).first()
    assert hits / toxic > 0.8
    assert hits / found > 0.9


def test_label_model_recovers_voter_quality():
    """Made-up votes: good voters, one that fires at random, and one good voter many times over; 3% of labels are wrong."""
    rng = np.random.default_rng(1)
    truth = rng.random(20_000) < 0.1
    fired = np.zeros((len(truth), VOTERS))
    for k in range(6):
        fired[:, k] = np.where(truth, rng.random(len(truth)) < 0.7, rng.random(len(truth)) < 0.02)
    fired[:, 6] = rng.random(len(truth)) < 0.3
    fired[:, 16:] = fired[:, :1]
    labelled = (truth ^ (rng.random(len(truth)) < 0.03)).astype(float)
    posterior = posterior_labels(fired, np.ones(len(truth)), labelled)
    assert ((posterior > 0.5) == truth).mean() > 0.98


def test_odd_rows_and_missing_labels(spark):
    """Made-up documents; the word ``vrokk`` marks the toxic ones."""
    rows = [(k, "some vrokk here" if k % 4 == 0 else "some words here", "x") for k in range(80)]
    rows += [(100, None, "x"), (101, "", "x"), (None, "a vrokk", "x"), (3, "repeated id", "x")]
    rows += [(102, "plain " * 200_000 + "vrokk", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    labels = spark.createDataFrame(
        [(k, int(k % 4 == 0)) for k in range(80)] + [(None, 1), (5, None), (0, 0)], "doc_id long, toxic int"
    )
    model = fit_toxicity(docs, labels)
    scored = {(r.doc_id, r.text and r.text[:9]): r.score for r in score_toxicity(docs, model).collect()}
    assert len(scored) == len(rows)
    toxic = {key for key, score in scored.items() if score >= 0.3}
    assert toxic == {(r[0], r[1][:9]) for r in rows if r[1] and "vrokk" in r[1]}
    unlabelled = fit_toxicity(docs, labels.limit(0))
    assert score_toxicity(docs, unlabelled).filter("score >= 0.3 or score is null").count() == 0
    assert score_toxicity(docs.limit(0), fit_toxicity(docs.limit(0), labels)).count() == 0
